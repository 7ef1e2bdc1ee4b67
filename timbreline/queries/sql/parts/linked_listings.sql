-- The groups of the rows of a table named listed that are chained by an id, or by an artist and a title.
WITH RECURSIVE links AS (
    SELECT source_rank AS a, min(source_rank) OVER (PARTITION BY recording_id) AS b FROM listed WHERE recording_id <> ''
    UNION
    SELECT source_rank, min(source_rank) OVER (PARTITION BY artist_id, clean_title)
    FROM listed WHERE artist_id IS NOT NULL AND clean_title <> ''),
arcs AS (SELECT a, b FROM links WHERE a <> b UNION SELECT b, a FROM links WHERE a <> b),
reached AS (
    SELECT source_rank, source_rank AS start FROM listed
    UNION
    SELECT b, start FROM reached JOIN arcs ON a = source_rank WHERE start < b)
SELECT source_rank, min(start) AS group_rank, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached GROUP BY source_rank
