WITH facts AS (
    SELECT instrument, count(*) FILTER (NOT wanted) AS published, count(*) FILTER (wanted) AS staged
    FROM (SELECT *, true AS wanted FROM (${load_trends}) UNION ALL SELECT *, false FROM instrument_trends)
    GROUP BY instrument, recording_name, release_year, country_code)
SELECT instrument,
       CASE WHEN sum(published) = 0 THEN 'added' WHEN sum(staged) = 0 THEN 'removed'
            WHEN bool_and(published = staged) THEN 'unchanged' ELSE 'replaced' END AS action,
       CAST(sum(published) AS BIGINT) AS rows_before, CAST(sum(staged) AS BIGINT) AS rows_after
FROM facts GROUP BY instrument
