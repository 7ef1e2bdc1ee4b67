WITH per_artist AS (
    SELECT instrument, decade, artist_id, count(*) AS own,
           count(*) / sum(count(*)) OVER (PARTITION BY instrument, decade) AS fraction
    FROM (SELECT *, release_year // 10 * 10 AS decade FROM (${parts/listings}))
    JOIN (${parts/credits}) USING (source_rank)
    WHERE decade IS NOT NULL AND artist_id IS NOT NULL GROUP BY instrument, decade, artist_id)
SELECT instrument, decade, CAST(sum(own) AS BIGINT) AS recordings, count(*) AS artists,
       first(artist_id ORDER BY own DESC, artist_id) AS top_artist_id, max(fraction) AS top_share,
       sum(fraction * fraction) AS concentration
FROM per_artist GROUP BY instrument, decade
