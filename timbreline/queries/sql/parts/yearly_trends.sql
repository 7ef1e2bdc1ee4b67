-- Published rows per instrument, country and year within the range.
SELECT instrument, country_code, release_year, count(*) AS recordings
FROM instrument_trends WHERE release_year BETWEEN 1950 AND 2026 GROUP BY ALL
