WITH marked AS (
    SELECT *, row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY country_rank, country_seq) = 1
              AS wins
    FROM (${stratified_sample}))
SELECT CASE grouping(country_code, instrument_name) WHEN 0 THEN 'stratum' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country_code, instrument_name, count(*) AS kept,
       count(*) FILTER (wins) AS staged, count(*) FILTER (NOT wins) AS lost
FROM marked GROUP BY ROLLUP (country_code, instrument_name)
