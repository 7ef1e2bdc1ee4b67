SELECT recording_id, instrument_name, recording_name, release_year, country_code FROM (${stratified_sample})
QUALIFY row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY country_rank, country_seq) = 1
