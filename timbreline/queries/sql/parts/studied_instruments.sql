-- The instruments of a build: those it finds, or else the saved ones. Needs settings (instrument_count).
WITH scouted AS (${scout_instruments})
SELECT * FROM scouted WHERE instrument_order <= (SELECT instrument_count FROM settings)
UNION ALL
SELECT * FROM saved_instruments WHERE NOT EXISTS (FROM scouted)
