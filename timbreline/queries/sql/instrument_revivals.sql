WITH gaps AS (
    SELECT *, release_year - 1
              - lag(release_year) OVER (PARTITION BY instrument, country_code ORDER BY release_year) AS silence
    FROM (${parts/yearly_trends}) WHERE country_code <> ''),
spells AS (
    SELECT *, max(release_year) FILTER (silence >= 10)
                  OVER (PARTITION BY instrument, country_code ORDER BY release_year) AS revived_year
    FROM gaps)
SELECT instrument, country_code, revived_year, max(release_year) AS last_year,
       first(silence ORDER BY release_year) AS silent_years, CAST(sum(recordings) AS BIGINT) AS recordings
FROM spells WHERE revived_year IS NOT NULL GROUP BY instrument, country_code, revived_year
