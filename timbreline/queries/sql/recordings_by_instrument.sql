SELECT source_rank, recording_id, title
FROM (${qualified_recordings}) JOIN (${parts/entries}) USING (source_rank) WHERE instrument_name = 'piano'
