WITH stored AS (
    SELECT instrument_name, coalesce(completed, false) AS was_completed,
           coalesce(recordings_fetched, 0) AS fetched, coalesce(last_offset, 0) AS skipped
    FROM saved_instruments LEFT JOIN harvest_progress USING (instrument_name)),
hits AS (
    SELECT instrument_name, recording_id, is_valid,
           row_number() OVER (PARTITION BY instrument_name ORDER BY source_rank) AS place
    FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank) JOIN (${parts/placements}) USING (source_rank)
    WHERE country_code = 'US' AND instrument_name IN (SELECT instrument_name FROM stored WHERE NOT was_completed))
SELECT instrument_name, was_completed,
       count(DISTINCT recording_id) FILTER (is_valid AND place > skipped AND taken IS NULL) AS rows_added,
       fetched + count(*) FILTER (is_valid AND place > skipped) AS recordings_fetched,
       CASE WHEN was_completed THEN skipped ELSE greatest(skipped, count(place)) END AS last_offset
FROM stored LEFT JOIN hits USING (instrument_name)
LEFT JOIN (SELECT recording_id, instrument_name, true AS taken FROM staged_recordings)
    USING (recording_id, instrument_name)
GROUP BY instrument_name, was_completed, fetched, skipped
