WITH fresh AS (
    SELECT recording_id, instrument_name, recording_name AS new_name, release_year AS new_year
    FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank) WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY source_rank) = 1)
SELECT recording_id, instrument_name, coalesce(new_name, s.recording_name) AS recording_name,
       coalesce(new_year, s.release_year) AS release_year, country_code,
       CASE WHEN new_year IS NULL THEN 'deleted'
            WHEN new_name = s.recording_name AND new_year = s.release_year THEN 'unchanged'
            ELSE 'updated' END AS action
FROM staged_recordings s LEFT JOIN fresh USING (recording_id, instrument_name)
