WITH listed_names AS (${parts/known_instruments}) FROM (${parts/nearest_names})
