WITH fetched AS (
    SELECT instrument_name, CAST(coalesce(sum(len(answer."recording-list")), 0) AS BIGINT) AS hits,
           last(page_offset ORDER BY fetched_at, request_id) AS page_offset, max(fetched_at) AS latest
    FROM (${parts/requests}) WHERE page_limit = 100 AND answer IS NOT NULL AND instrument_name <> ''
    GROUP BY instrument_name)
SELECT instrument_name, coalesce(coalesce(p.recordings_fetched, 0) + hits, p.recordings_fetched) AS recordings_fetched,
       coalesce(page_offset, p.last_offset) AS last_offset,
       CASE WHEN p.instrument_name IS NULL THEN false ELSE p.completed END AS completed,
       coalesce(latest, p.last_updated) AS last_updated
FROM harvest_progress p FULL JOIN fetched USING (instrument_name)
