-- Each catalogue name that has an id, with its first such rank.
SELECT name AS instrument_name, min(source_rank) AS catalog_rank
FROM instrument_catalog WHERE name <> '' AND id <> '' GROUP BY name
