WITH requests AS (SELECT * EXCLUDE (answer), answer IS NOT NULL AS succeeded FROM (${parts/requests}))
SELECT f.request_id, f.task_id, f.fetched_at, r.request_id AS retry_id, r.fetched_at AS retried_at
FROM requests f
LEFT JOIN requests r
  ON r.succeeded AND r.task_id = f.task_id AND r.country_code = f.country_code
 AND r.instrument_name IS NOT DISTINCT FROM f.instrument_name
 AND r.page_limit = f.page_limit AND r.page_offset = f.page_offset
 AND r.fetched_at > f.fetched_at AND r.fetched_at <= f.fetched_at + INTERVAL 15 MINUTE
WHERE NOT f.succeeded
QUALIFY row_number() OVER (PARTITION BY f.request_id ORDER BY r.fetched_at, r.request_id) = 1
