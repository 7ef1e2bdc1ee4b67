WITH RECURSIVE strata AS (
    SELECT country_code, instrument_name, total, target,
           CAST(ceil(target / (SELECT count(*) FROM saved_instruments)) AS BIGINT) AS quota,
           coalesce(hits, 0) AS valid_hits,
           row_number() OVER (PARTITION BY country_code ORDER BY instrument_order) AS turn
    FROM (${country_targets}) CROSS JOIN saved_instruments
    LEFT JOIN (SELECT country_code, instrument_name, count(*) AS hits
               FROM (${stratum_hits}) JOIN (${parts/listings}) USING (source_rank) WHERE is_valid GROUP BY ALL)
        USING (country_code, instrument_name)),
turns AS (
    SELECT DISTINCT country_code, CAST(0 AS BIGINT) AS turn, CAST(0 AS BIGINT) AS kept, target AS remaining FROM strata
    UNION ALL
    SELECT s.country_code, s.turn, least(quota, valid_hits, remaining), remaining - least(quota, valid_hits, remaining)
    FROM turns t JOIN strata s ON s.country_code = t.country_code AND s.turn = t.turn + 1)
SELECT country_code, instrument_name, total, target, quota, valid_hits, kept
FROM strata JOIN turns USING (country_code, turn)
