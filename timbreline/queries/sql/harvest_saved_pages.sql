WITH reduced AS (
    SELECT *, [r.country FOR r IN releases IF r.country <> ''] AS countries,
           CAST(list_min([left(r.date, 4) FOR r IN releases
                          IF regexp_matches(r.date, '^[0-9]{4}') AND left(r.date, 4) BETWEEN '1950' AND '2026'])
                AS INTEGER) AS release_year
    FROM (${parts/page_hits}) WHERE instrument_name <> '' AND recording_id <> '')
SELECT recording_id, instrument_name, recording_name, release_year,
       CASE WHEN list_contains(countries, country_code) THEN country_code
            ELSE coalesce(countries[1], country_code) END AS country_code
FROM reduced WHERE release_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY fetched_at, request_id, list_pos) = 1
