WITH dated AS (
    SELECT * FROM (${parts/listings}) JOIN (${parts/credits}) USING (source_rank) WHERE release_year IS NOT NULL)
SELECT instrument, release_year, count(*) AS recordings, year_total, count(*) / year_total AS share,
       CAST(rank() OVER (PARTITION BY release_year ORDER BY count(*) DESC) AS INTEGER) AS year_rank
FROM dated
JOIN (SELECT release_year, count(DISTINCT source_rank) AS year_total FROM dated GROUP BY ALL) USING (release_year)
GROUP BY instrument, release_year, year_total
