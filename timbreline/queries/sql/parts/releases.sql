-- One row per element of a releases list, with its year if it has one.
SELECT source_rank, release_pos, entry.date AS date, entry.country AS country, entry.status AS status,
       CASE WHEN regexp_matches(entry.date, '^[0-9]{4}') AND left(entry.date, 4) BETWEEN '1950' AND '2026'
            THEN CAST(left(entry.date, 4) AS INTEGER) END AS year
FROM (SELECT source_rank, unnest(releases) AS entry, generate_subscripts(releases, 1) AS release_pos
      FROM recording_corpus)
