WITH strata AS (SELECT * FROM (${sample_allocation}) JOIN saved_instruments USING (instrument_name)),
dealt AS (
    SELECT country_code, instrument_name, lap
    FROM (SELECT *, unnest(range(valid_hits)) AS lap FROM strata)
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY lap, instrument_order) <= target)
SELECT country_code, instrument_name, target, valid_hits, count(lap) AS allocated
FROM strata LEFT JOIN dealt USING (country_code, instrument_name) GROUP BY ALL
