SELECT country_code, count(*) AS total, count(*) FILTER (official) AS official_total,
       count(*) FILTER (is_valid) AS valid_total
FROM (${candidate_recordings}) JOIN (${parts/listings}) USING (source_rank) GROUP BY country_code
