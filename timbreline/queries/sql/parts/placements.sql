-- Each corpus row once per country of its releases, with its least year there.
SELECT source_rank, country AS country_code, min(year) AS local_year
FROM (${parts/releases}) WHERE country IS NOT NULL GROUP BY ALL
