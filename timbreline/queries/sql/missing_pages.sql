WITH requests AS (
    SELECT *, answer."recording-count" AS stated FROM (${parts/requests}) WHERE instrument_name IS NOT NULL),
sizes AS (
    SELECT task_id, country_code, instrument_name, last(stated ORDER BY fetched_at, request_id) AS size
    FROM requests WHERE stated IS NOT NULL GROUP BY ALL)
SELECT task_id, country_code, instrument_name, page_offset, count(*) AS attempts,
       last(http_status ORDER BY fetched_at, request_id) AS last_status,
       CASE WHEN size IS NOT NULL THEN CAST(least(100, greatest(0, size - page_offset)) AS INTEGER) END AS lost_hits
FROM requests LEFT JOIN sizes USING (task_id, country_code, instrument_name)
WHERE page_limit = 100 GROUP BY task_id, country_code, instrument_name, page_offset, size HAVING count(answer) = 0
