WITH listed AS (SELECT * FROM (${parts/entries}) JOIN saved_instruments USING (instrument_name)),
world AS (
    SELECT instrument_name, list(release_year ORDER BY release_year)[(count(*) + 9) // 10] AS world_year
    FROM listed JOIN (${parts/listings}) USING (source_rank) WHERE release_year IS NOT NULL GROUP BY instrument_name)
SELECT instrument_name, country_code, count(*) AS recordings, min(local_year) AS first_year,
       list(local_year ORDER BY local_year)[(count(*) + 9) // 10] AS takeoff_year,
       takeoff_year - world_year AS lag_years
FROM listed JOIN (${parts/placements}) USING (source_rank) JOIN candidate_countries USING (country_code)
JOIN world USING (instrument_name)
WHERE local_year IS NOT NULL GROUP BY instrument_name, country_code, world_year
