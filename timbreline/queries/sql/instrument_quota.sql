SELECT country_code, country_rank, instrument_name, stratum_seq, page_index, source_rank, recording_id,
       recording_name, release_year
FROM (${parts/default_sample})
