SELECT instrument_name AS instrument, recording_name, release_year, country_code
FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank) JOIN (${parts/placements}) USING (source_rank)
JOIN (${parts/known_instruments}) USING (instrument_name) JOIN (${parts/ranked_countries}) USING (country_code)
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY source_rank, country_rank) = 1
