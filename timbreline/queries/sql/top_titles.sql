SELECT instrument,
       CAST(row_number() OVER (PARTITION BY instrument ORDER BY count(*) DESC, title) AS INTEGER) AS title_rank,
       title, count(*) AS recordings, count(DISTINCT country_code) FILTER (country_code <> '') AS countries
FROM (SELECT *, regexp_replace(regexp_replace(lower(recording_name), '^ +| +$', '', 'g'), ' +', ' ', 'g') AS title
      FROM instrument_trends)
WHERE title NOT IN ('', 'unknown') GROUP BY instrument, title QUALIFY title_rank <= 10
