SELECT date_trunc('hour', fetched_at) AS hour_start, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed,
       count(*) FILTER (http_status = 200 AND answer IS NULL) AS unreadable,
       CAST(coalesce(sum(len(answer."recording-list")), 0) AS BIGINT) AS hits,
       count(*) FILTER (saved_at > fetched_at + INTERVAL 10 MINUTE) AS late
FROM (${parts/requests}) GROUP BY hour_start
