WITH compared AS (
    SELECT *, recording_name IS DISTINCT FROM
              lag(recording_name) OVER (PARTITION BY recording_id ORDER BY fetched_at, request_id, list_pos) AS renamed
    FROM (${parts/page_hits}) WHERE recording_id <> ''),
versioned AS (
    SELECT *, CAST(count(*) FILTER (renamed) OVER (PARTITION BY recording_id ORDER BY fetched_at, request_id, list_pos)
                   AS INTEGER) AS version
    FROM compared)
SELECT recording_id, version, recording_name, count(*) AS sightings, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY recording_id ORDER BY version) AS valid_to
FROM versioned GROUP BY recording_id, version, recording_name
