-- Staging after a build with the default settings.
WITH settings AS (SELECT 0.1 AS ratio, 5000 AS cap, 30 AS instrument_count),
visible AS (${parts/listings}),
chosen AS (${parts/studied_instruments}),
countries AS (${top_countries})
SELECT * FROM (${parts/staged_sample})
