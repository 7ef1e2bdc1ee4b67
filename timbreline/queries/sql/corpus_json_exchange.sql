SELECT source_rank, CAST(coalesce(release_pos, 0) AS INTEGER) AS release_pos, recording_id, title, instrument_count,
       date AS release_date, country, status
FROM (${scan_recordings}) LEFT JOIN (${parts/releases}) USING (source_rank)
