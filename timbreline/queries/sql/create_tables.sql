WITH progress AS (
    SELECT * FROM harvest_progress
    UNION ALL
    SELECT instrument_name, 0, 0, false, TIMESTAMP '2026-01-01'
    FROM saved_instruments ANTI JOIN harvest_progress USING (instrument_name)),
counted AS (
    SELECT 'saved_instruments' AS table_name, count(*) AS row_count,
           ['instrument_name', 'instrument_uuid', 'instrument_order'] AS column_names,
           [count(instrument_name), count(instrument_uuid), count(instrument_order)] AS filled
    FROM saved_instruments
    UNION ALL
    SELECT 'staged_recordings', count(*),
           ['recording_id', 'instrument_name', 'recording_name', 'release_year', 'country_code'],
           [count(recording_id), count(instrument_name), count(recording_name),
            count(release_year), count(country_code)]
    FROM staged_recordings
    UNION ALL
    SELECT 'harvest_progress', count(*),
           ['instrument_name', 'recordings_fetched', 'last_offset', 'completed', 'last_updated'],
           [count(instrument_name), count(recordings_fetched), count(last_offset),
            count(completed), count(last_updated)]
    FROM progress
    UNION ALL
    SELECT 'instrument_trends', count(*),
           ['instrument', 'recording_name', 'release_year', 'country_code'],
           [count(instrument), count(recording_name), count(release_year), count(country_code)]
    FROM instrument_trends)
SELECT table_name, unnest(column_names) AS column_name,
       CAST(generate_subscripts(column_names, 1) AS INTEGER) AS column_pos,
       row_count, row_count - unnest(filled) AS null_count
FROM counted
