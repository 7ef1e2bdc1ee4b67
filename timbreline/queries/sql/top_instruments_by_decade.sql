WITH charts AS (
    SELECT country_code, decade,
           CAST(row_number() OVER (PARTITION BY country_code, decade ORDER BY count(*) DESC, instrument) AS INTEGER)
               AS decade_rank,
           instrument, count(*) AS recordings
    FROM (SELECT *, release_year // 10 * 10 AS decade FROM (${parts/listings}))
    JOIN (${parts/credits}) USING (source_rank) JOIN (${candidate_recordings}) USING (source_rank)
    WHERE decade IS NOT NULL GROUP BY country_code, decade, instrument)
SELECT * FROM charts
LEFT JOIN (SELECT country_code, decade + 10 AS decade, instrument, decade_rank AS previous_rank FROM charts)
    USING (country_code, decade, instrument)
WHERE decade_rank <= 5
