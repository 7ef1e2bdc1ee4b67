WITH gaps AS (
    SELECT source_rank, release_year // 10 * 10 AS decade, min(year) FILTER (year > release_year) - release_year AS gap
    FROM (${parts/listings}) JOIN (${parts/releases}) USING (source_rank)
    WHERE release_year IS NOT NULL GROUP BY source_rank, release_year),
ranked AS (
    SELECT *, count(gap) OVER (PARTITION BY instrument_name, decade ORDER BY gap) AS reached,
           count(gap) OVER (PARTITION BY instrument_name, decade) AS size
    FROM gaps JOIN (${parts/entries}) USING (source_rank) JOIN saved_instruments USING (instrument_name))
SELECT instrument_name, decade, count(*) AS recordings, count(gap) AS reissued,
       min(gap) FILTER (2 * reached >= size) AS median_gap, min(gap) FILTER (10 * reached >= 9 * size) AS p90_gap
FROM ranked GROUP BY instrument_name, decade
