WITH scenarios AS (
    SELECT CAST(ratio AS DOUBLE) AS ratio, CAST(cap AS BIGINT) AS cap, official_only
    FROM (VALUES (0.01), (0.1), (0.5)) r (ratio), (VALUES (100), (5000), (1000000)) c (cap),
         (VALUES (false), (true)) o (official_only)),
visible AS (
    SELECT * FROM (${parts/listings}) JOIN (VALUES (false), (true)) o (official_only) ON official OR NOT official_only),
leaders AS (
    SELECT official_only, country_code, count(*) AS total
    FROM (${candidate_recordings}) JOIN visible USING (source_rank) JOIN candidate_countries USING (country_code)
    GROUP BY official_only, country_code, candidate_pos
    QUALIFY row_number() OVER (PARTITION BY official_only ORDER BY count(*) DESC, candidate_pos) <= 10),
targets AS (
    SELECT *, greatest(1, least(floor(total * ratio), cap)) AS target
    FROM scenarios JOIN leaders USING (official_only)),
offers AS (
    SELECT *, least(ceil(target / (SELECT count(*) FROM saved_instruments)), coalesce(hits, 0)) AS offered
    FROM targets CROSS JOIN saved_instruments
    LEFT JOIN (SELECT official_only, country_code, instrument_name, count(*) AS hits
               FROM (${stratum_hits}) JOIN visible USING (source_rank) WHERE is_valid GROUP BY ALL)
        USING (official_only, country_code, instrument_name)),
strata AS (
    SELECT *, least(target, sum(offered) OVER turns) - least(target, sum(offered) OVER turns - offered) AS kept
    FROM offers WINDOW turns AS (PARTITION BY ratio, cap, official_only, country_code ORDER BY instrument_order))
SELECT ratio, cap, official_only, CAST(coalesce(targeted, 0) AS BIGINT) AS target_rows,
       CAST(coalesce(kept, 0) AS BIGINT) AS kept_rows, coalesce(unfilled, 0) AS empty_strata
FROM scenarios
LEFT JOIN (SELECT ratio, cap, official_only, sum(target) AS targeted FROM targets GROUP BY ALL)
    USING (ratio, cap, official_only)
LEFT JOIN (SELECT ratio, cap, official_only, count(*) FILTER (kept = 0) AS unfilled, sum(kept) AS kept
           FROM strata GROUP BY ALL) USING (ratio, cap, official_only)
