WITH best AS (
    SELECT term_pos, name, id
    FROM priority_terms JOIN instrument_catalog ON contains(lower(name), lower(term))
    QUALIFY row_number() OVER (PARTITION BY term_pos ORDER BY lower(name) <> lower(term), source_rank) = 1),
discovered AS (
    SELECT 0 AS tier, term_pos AS place, name, id FROM best WHERE id <> ''
    UNION ALL
    SELECT 1, source_rank, name, id FROM instrument_catalog WHERE name <> '' AND id <> ''),
once AS (SELECT * FROM discovered QUALIFY row_number() OVER (PARTITION BY name ORDER BY tier, place) = 1)
SELECT name AS instrument_name, id AS instrument_uuid, row_number() OVER (ORDER BY tier, place) AS instrument_order
FROM once QUALIFY instrument_order <= 30
