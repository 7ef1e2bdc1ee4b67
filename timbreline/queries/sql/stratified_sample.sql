SELECT country_code, country_seq, country_rank, instrument_name, page_index, source_rank, recording_id,
       recording_name, release_year
FROM (${parts/default_sample}) WHERE country_seq <= target
