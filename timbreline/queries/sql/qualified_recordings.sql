SELECT source_rank, recording_id, title
FROM (${parts/listings}) JOIN (${parts/placements}) USING (source_rank) WHERE has_instrument AND country_code = 'US'
