WITH RECURSIVE raked AS (
    SELECT 0 AS step, instrument_name, country_code, decade, staged_rows, hits, CAST(1 AS DOUBLE) AS weight
    FROM (SELECT instrument_name, country_code, release_year // 10 * 10 AS decade, count(*) AS staged_rows
          FROM staged_recordings WHERE release_year BETWEEN 1950 AND 2026 AND country_code <> '' GROUP BY ALL)
    JOIN (SELECT instrument_name, country_code, release_year // 10 * 10 AS decade, count(*) AS hits
          FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank)
          JOIN (${parts/placements}) USING (source_rank) GROUP BY ALL) USING (instrument_name, country_code, decade)
    UNION ALL
    SELECT step + 1, instrument_name, country_code, decade, staged_rows, hits,
           weight * sum(hits) OVER margin / sum(weight * staged_rows) OVER margin
    FROM raked WHERE step < 30
    WINDOW margin AS (PARTITION BY [instrument_name, country_code, CAST(decade AS VARCHAR)][step % 3 + 1]))
SELECT * EXCLUDE (step) FROM raked WHERE step = 30
