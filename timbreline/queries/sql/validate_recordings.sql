SELECT source_rank, recording_id,
       CASE WHEN NOT has_instrument THEN 'no_instrument'
            WHEN source_rank NOT IN (SELECT source_rank FROM (${candidate_recordings})) THEN 'no_country'
            WHEN coalesce(recording_id, '') = '' THEN 'no_id'
            WHEN release_year IS NULL THEN 'no_year' ELSE 'ok' END AS verdict,
       coalesce(recording_id, '') <> ''
           AND source_rank > min(source_rank) OVER (PARTITION BY recording_id) AS repeated_id
FROM (${parts/listings})
