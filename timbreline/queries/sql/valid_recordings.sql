SELECT source_rank, recording_id, recording_name, release_year FROM (${parts/listings}) WHERE is_valid
