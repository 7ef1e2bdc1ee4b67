WITH cells AS (
    SELECT *, sqrt(sum(size * size) OVER (PARTITION BY country_code)) AS norm
    FROM (SELECT instrument, release_year // 10 AS decade, country_code, CAST(sum(recordings) AS DOUBLE) AS size
          FROM (${parts/yearly_trends}) WHERE country_code <> '' GROUP BY ALL))
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS shared_cells,
       sum(a.size * b.size) / (a.norm * b.norm) AS similarity
FROM cells a JOIN cells b USING (instrument, decade) WHERE a.country_code < b.country_code
GROUP BY a.country_code, b.country_code, a.norm, b.norm
