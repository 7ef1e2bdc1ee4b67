WITH placed AS (SELECT * FROM (${candidate_recordings}) JOIN (${parts/ranked_countries}) USING (country_code))
SELECT a.country_code AS country_a, b.country_code AS country_b, count(*) AS shared, a.total AS total_a,
       b.total AS total_b, count(*) / (a.total + b.total - count(*)) AS jaccard
FROM placed a JOIN placed b USING (source_rank) WHERE a.candidate_pos < b.candidate_pos
GROUP BY a.country_code, b.country_code, a.total, b.total
