-- The page sample, capped per country and reduced to one row per key.
SELECT recording_id, instrument_name, recording_name, release_year, country_code
FROM (${parts/page_sample}) WHERE country_seq <= target
QUALIFY row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY country_rank, country_seq) = 1
