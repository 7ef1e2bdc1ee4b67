SELECT source_rank, CAST(release_pos AS INTEGER) AS release_pos, year AS release_year
FROM (${parts/releases}) WHERE year IS NOT NULL
