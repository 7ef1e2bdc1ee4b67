SELECT recording_id, last(title ORDER BY fetched_at, request_id, list_pos) AS title,
       CAST(last(len(releases) ORDER BY fetched_at, request_id, list_pos) AS INTEGER) AS release_count,
       coalesce(string_agg(DISTINCT instrument_name, '|' ORDER BY instrument_name) FILTER (instrument_name <> ''), '')
           AS instruments,
       count(*) AS sightings, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (${parts/page_hits}) WHERE recording_id <> '' GROUP BY recording_id
