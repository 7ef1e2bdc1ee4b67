SELECT * FROM (${harvest_progress})
UNION ALL
SELECT * FROM harvest_progress ANTI JOIN saved_instruments USING (instrument_name)
