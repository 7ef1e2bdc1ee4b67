SELECT source_rank, id AS recording_id, title, artist_id,
       CAST(coalesce(len(instruments), 0) AS INTEGER) AS instrument_count,
       CAST(coalesce(len(releases), 0) AS INTEGER) AS release_count
FROM recording_corpus
