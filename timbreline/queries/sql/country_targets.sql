SELECT country_code, total, CAST(greatest(1, least(floor(total * CAST(0.1 AS DOUBLE)), 5000)) AS BIGINT) AS target
FROM (${parts/ranked_countries})
