WITH counts AS (${parts/yearly_trends}),
filled AS (
    SELECT instrument, country_code, release_year, coalesce(recordings, 0) AS recordings
    FROM (SELECT instrument, country_code, CAST(unnest(range(min(release_year), 2027)) AS INTEGER) AS release_year
          FROM counts GROUP BY instrument, country_code)
    LEFT JOIN counts USING (instrument, country_code, release_year))
SELECT *, (recordings - lag(recordings) OVER series) / nullif(lag(recordings) OVER series, 0) AS growth,
       avg(recordings) OVER (series ROWS 4 PRECEDING) AS moving_avg,
       CAST(sum(recordings) OVER series AS BIGINT) AS running_total
FROM filled WINDOW series AS (PARTITION BY instrument, country_code ORDER BY release_year)
