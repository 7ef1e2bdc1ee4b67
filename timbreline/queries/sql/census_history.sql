WITH counts AS (
    SELECT *, CAST(fetched_at AS DATE) AS day, coalesce(answer."recording-count", 0) AS stated,
           row_number() OVER (ORDER BY fetched_at, request_id) AS turn
    FROM (${parts/requests}) SEMI JOIN candidate_countries USING (country_code)
    WHERE page_limit = 1 AND instrument_name IS NULL),
known AS (
    SELECT census_date, c.country_code, candidate_pos, arg_max(stated, turn) AS taken,
           arg_max(stated, turn) FILTER (answer IS NOT NULL) AS total,
           max(fetched_at) FILTER (answer IS NOT NULL) AS counted_at
    FROM (SELECT DISTINCT day AS census_date FROM counts) CROSS JOIN candidate_countries c
    LEFT JOIN counts ON counts.country_code = c.country_code AND day <= census_date GROUP BY ALL)
SELECT census_date, country_code, total, counted_at,
       CAST(if(total > 0, rank() OVER (PARTITION BY census_date ORDER BY total DESC NULLS LAST, candidate_pos), NULL)
            AS INTEGER) AS country_rank,
       CAST(if(taken > 0, rank() OVER (PARTITION BY census_date ORDER BY taken DESC NULLS LAST, candidate_pos), NULL)
            AS INTEGER) AS harvester_rank
FROM known
