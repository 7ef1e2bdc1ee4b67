WITH RECURSIVE credited AS (${parts/credits}),
corpus AS (SELECT count(DISTINCT source_rank) AS size FROM credited),
grown AS (
    SELECT source_rank, [instrument] AS members FROM credited
    UNION ALL
    SELECT source_rank, members
    FROM (SELECT source_rank, list_append(grown.members, instrument) AS members,
                 count(*) OVER (PARTITION BY grown.members, instrument) AS recordings
          FROM grown JOIN credited USING (source_rank) WHERE instrument > grown.members[-1])
    WHERE recordings >= 10 AND recordings * 500 >= (SELECT size FROM corpus))
SELECT array_to_string(members, '|') AS lineup, CAST(len(members) AS INTEGER) AS lineup_size, count(*) AS recordings,
       count(*) / (SELECT size FROM corpus) AS support
FROM grown WHERE len(members) >= 2 GROUP BY members
