WITH facts AS (
    SELECT instrument, release_year, count(*) OVER (PARTITION BY instrument, release_year) AS in_year,
           2 * count(*) OVER (PARTITION BY instrument ORDER BY release_year)
               >= count(*) OVER (PARTITION BY instrument) AS past_half
    FROM instrument_trends WHERE release_year BETWEEN 1950 AND 2026)
SELECT instrument, count(*) AS recordings, min(release_year) AS first_year, max(release_year) AS last_year,
       CAST(count(DISTINCT release_year) AS INTEGER) AS active_years,
       min(release_year) FILTER (past_half) AS median_year,
       first(release_year ORDER BY in_year DESC, release_year) AS peak_year, max(in_year) AS peak_recordings
FROM facts GROUP BY instrument
