SELECT source_rank, recording_id, title FROM (${parts/listings}) WHERE official
