WITH shares AS (${instrument_shares}),
fitted AS (
    SELECT instrument, CAST(sum(recordings) AS BIGINT) AS recordings, avg(coalesce(share, 0)) AS mean_share,
           CASE WHEN count(*) > 1 THEN regr_slope(coalesce(share, 0), release_year) END AS raw_slope
    FROM (SELECT DISTINCT instrument FROM shares) CROSS JOIN (SELECT DISTINCT release_year FROM shares)
    LEFT JOIN shares USING (instrument, release_year) GROUP BY instrument)
SELECT instrument, recordings, mean_share, CASE WHEN abs(raw_slope) < 1e-15 THEN 0 ELSE raw_slope END AS slope
FROM fitted
