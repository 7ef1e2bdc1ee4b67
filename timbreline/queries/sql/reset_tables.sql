SELECT 'saved_instruments' AS table_name, count(*) AS rows_before, count(*) AS rows_after FROM saved_instruments
UNION ALL SELECT 'staged_recordings', count(*), 0 FROM staged_recordings
UNION ALL SELECT 'harvest_progress', count(*), 0 FROM harvest_progress
UNION ALL SELECT 'instrument_trends', count(*), 0 FROM instrument_trends
