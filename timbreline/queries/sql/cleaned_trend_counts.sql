WITH listed_names AS (
    SELECT name AS instrument_name, min(source_rank) AS catalog_rank FROM instrument_catalog WHERE name <> '' GROUP BY 1),
spellings AS (
    SELECT instrument_name AS instrument, instrument_name FROM listed_names
    UNION ALL
    SELECT credit_name, matched_name FROM (${parts/nearest_names})
    WHERE 5 * distance <= length(trim(lower(credit_name), ' '))),
listed AS (
    SELECT * REPLACE (if(count(*) OVER (PARTITION BY artist_id) < greatest(0.05 * count(*) OVER (), 20), artist_id, NULL)
                      AS artist_id)
    FROM (${parts/listings})),
mended AS (
    SELECT instrument_name, release_year, instrument = instrument_name AS spelt_exactly,
           row_number() OVER (PARTITION BY instrument_name, group_rank ORDER BY release_year) = 1 AS counts
    FROM (${parts/listings}) JOIN (${parts/credits}) USING (source_rank) JOIN spellings USING (instrument)
    JOIN (${parts/linked_listings}) USING (source_rank)
    WHERE release_year IS NOT NULL)
SELECT instrument_name, release_year, count(*) FILTER (spelt_exactly) AS listings,
       count(*) FILTER (counts) AS recordings
FROM mended WHERE spelt_exactly OR counts GROUP BY instrument_name, release_year
