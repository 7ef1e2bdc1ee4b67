-- Each corpus row once per name that it lists.
SELECT DISTINCT source_rank, instrument_name
FROM (SELECT source_rank, unnest(instruments) AS instrument_name FROM recording_corpus)
WHERE instrument_name IS NOT NULL
