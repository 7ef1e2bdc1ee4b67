SELECT country_code, count(*) AS recordings, count(*) FILTER (local_year IS NULL) AS no_local_year,
       count(*) FILTER (local_year > release_year) AS shifted,
       avg(local_year - release_year) AS mean_shift, max(local_year - release_year) AS max_shift
FROM (${parts/listings}) JOIN (${parts/placements}) USING (source_rank) JOIN candidate_countries USING (country_code)
WHERE has_instrument AND release_year IS NOT NULL GROUP BY country_code
