SELECT load_pos // 1000 + 1 AS batch_no, CAST(count(*) AS INTEGER) AS batch_rows,
       first(instrument_name ORDER BY load_pos) AS first_instrument,
       first(release_year ORDER BY load_pos) AS first_year,
       last(instrument_name ORDER BY load_pos) AS last_instrument,
       last(release_year ORDER BY load_pos) AS last_year
FROM (${sort_trends}) GROUP BY batch_no
