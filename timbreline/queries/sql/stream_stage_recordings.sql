SELECT * FROM (${harvest_saved_pages}) ANTI JOIN staged_recordings USING (recording_id, instrument_name)
