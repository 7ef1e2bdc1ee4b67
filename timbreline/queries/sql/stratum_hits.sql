SELECT country_code, instrument_name, source_rank
FROM (${candidate_recordings}) JOIN (${parts/entries}) USING (source_rank)
JOIN saved_instruments USING (instrument_name)
