WITH gaps AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY task_id ORDER BY fetched_at) + INTERVAL 5 MINUTE AS opens
    FROM (SELECT DISTINCT request_id, task_id, fetched_at, http_status FROM search_pages))
SELECT task_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY task_id ORDER BY fetched_at) AS session_no FROM gaps)
GROUP BY task_id, session_no
