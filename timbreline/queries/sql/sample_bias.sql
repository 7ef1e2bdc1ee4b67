WITH counts AS (
    SELECT instrument_name, release_year, count(*) FILTER (sampled) AS s, count(*) FILTER (NOT sampled) AS p
    FROM (SELECT instrument_name, release_year, true AS sampled FROM staged_recordings
          UNION ALL
          SELECT instrument_name, release_year, false
          FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank))
    WHERE release_year BETWEEN 1950 AND 2026 GROUP BY ALL),
gaps AS (
    SELECT *, abs(sum(s) OVER so_far / sum(s) OVER whole - sum(p) OVER so_far / sum(p) OVER whole) AS gap
    FROM counts WINDOW whole AS (PARTITION BY instrument_name), so_far AS (whole ORDER BY release_year))
SELECT instrument_name, CAST(sum(s) AS BIGINT) AS sample_rows, CAST(sum(p) AS BIGINT) AS population_rows,
       sum(s * release_year) / sum(s) AS sample_mean, sum(p * release_year) / sum(p) AS population_mean,
       max(gap) AS max_gap
FROM gaps GROUP BY instrument_name HAVING sum(s) > 0 AND sum(p) > 0
