WITH settings AS (SELECT 0.1 AS ratio, 5000 AS cap),
visible AS (${parts/listings}),
chosen AS (SELECT * FROM saved_instruments),
countries AS (SELECT country_code, count(*) AS total, 1 AS country_rank
              FROM visible JOIN (${parts/placements}) USING (source_rank)
              WHERE has_instrument AND country_code = 'GB' GROUP BY country_code)
SELECT * FROM (${parts/staged_sample}) ANTI JOIN staged_recordings USING (recording_id, instrument_name)
