-- The page sample of the saved instruments in the top countries, before the cap.
WITH settings AS (SELECT 0.1 AS ratio, 5000 AS cap),
visible AS (${parts/listings}),
chosen AS (SELECT * FROM saved_instruments),
countries AS (${top_countries})
SELECT * FROM (${parts/page_sample})
