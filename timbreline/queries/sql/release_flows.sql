WITH origins AS (
    SELECT source_rank, country AS origin, year FROM (${parts/releases}) WHERE year IS NOT NULL AND country <> ''
    QUALIFY row_number() OVER (PARTITION BY source_rank ORDER BY year, release_pos) = 1)
SELECT origin, country_code AS destination, count(*) AS recordings, count(*) FILTER (local_year = year) AS same_year,
       avg(local_year - year) AS mean_lag, max(local_year - year) AS max_lag
FROM origins JOIN (${parts/placements}) USING (source_rank)
WHERE country_code NOT IN ('', origin) AND local_year IS NOT NULL GROUP BY origin, country_code
