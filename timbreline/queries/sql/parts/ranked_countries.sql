-- Every candidate with recordings, ranked.
SELECT country_code, candidate_pos, count(*) AS total,
       CAST(row_number() OVER (ORDER BY count(*) DESC, candidate_pos) AS INTEGER) AS country_rank
FROM (${candidate_recordings}) JOIN candidate_countries USING (country_code)
GROUP BY country_code, candidate_pos
