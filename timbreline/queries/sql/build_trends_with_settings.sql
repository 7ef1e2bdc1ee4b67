WITH settings AS (SELECT 0.29 AS ratio, 500 AS cap, 12 AS instrument_count),
visible AS (SELECT * FROM (${parts/listings}) WHERE official),
chosen AS (${parts/studied_instruments}),
countries AS (
    SELECT country_code, count(*) AS total, row_number() OVER (ORDER BY count(*) DESC, candidate_pos) AS country_rank
    FROM (${candidate_recordings}) JOIN visible USING (source_rank) JOIN candidate_countries USING (country_code)
    GROUP BY country_code, candidate_pos QUALIFY country_rank <= 10)
SELECT instrument_name AS instrument, recording_name, release_year, country_code FROM (${parts/staged_sample})
