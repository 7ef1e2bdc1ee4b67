WITH settings AS (SELECT 0.1 AS ratio, 5000 AS cap),
visible AS (${parts/listings}),
chosen AS (SELECT * FROM saved_instruments),
countries AS (SELECT country_code, total, candidate_pos AS country_rank FROM (${parts/ranked_countries}))
SELECT * FROM (${parts/staged_sample})
