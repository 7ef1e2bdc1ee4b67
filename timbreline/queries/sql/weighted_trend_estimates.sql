WITH weighted AS (
    SELECT instrument_name, release_year,
           coalesce(hits, 0) / count(*) OVER (PARTITION BY country_code, instrument_name) AS weight
    FROM staged_recordings
    LEFT JOIN (SELECT country_code, instrument_name, count(*) AS hits
               FROM (${parts/entries}) JOIN (${parts/placements}) USING (source_rank) GROUP BY ALL)
        USING (country_code, instrument_name)
    WHERE release_year BETWEEN 1950 AND 2026 AND country_code <> '')
SELECT instrument_name, release_year, count(*) AS sample_rows, sum(weight) AS estimated_hits FROM weighted GROUP BY ALL
