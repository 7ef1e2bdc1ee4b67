-- One row per corpus row, with what a harvest derives from it.
SELECT source_rank, id AS recording_id, title, coalesce(title, 'Unknown') AS recording_name, artist_id,
       regexp_replace(regexp_replace(lower(title), '^ +| +$', '', 'g'), ' +', ' ', 'g') AS clean_title,
       coalesce(len(instruments), 0) > 0 AS has_instrument, release_year, coalesce(official, false) AS official,
       coalesce(id <> '' AND release_year IS NOT NULL, false) AS is_valid
FROM recording_corpus
LEFT JOIN (SELECT source_rank, min(year) AS release_year, bool_or(lower(status) = 'official') AS official
           FROM (${parts/releases}) GROUP BY source_rank) USING (source_rank)
