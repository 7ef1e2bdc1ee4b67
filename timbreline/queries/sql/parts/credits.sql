-- Each corpus row once per non-empty name that it lists.
SELECT source_rank, instrument_name AS instrument FROM (${parts/entries}) WHERE instrument_name <> ''
