SELECT request_id, page_offset + list_pos AS hit_pos, country_code, instrument_name,
       coalesce(recording_count, 0) AS recording_count, recording_id, recording_name,
       CAST(len(releases) AS INTEGER) AS release_count
FROM (${parts/page_hits})
