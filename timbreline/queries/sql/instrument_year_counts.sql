SELECT instrument, release_year, count(*) AS recordings,
       count(DISTINCT country_code) FILTER (country_code <> '') AS countries
FROM instrument_trends GROUP BY ALL
