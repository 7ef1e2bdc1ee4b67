SELECT country_code,
       CAST(row_number() OVER (PARTITION BY country_code ORDER BY min(country_seq)) AS INTEGER) AS request_no,
       instrument_name, page_index * 100 AS page_offset, count(*) AS rows_taken
FROM (${stratified_sample}) GROUP BY country_code, instrument_name, page_index
