SELECT country, date_class, count(*) AS release_count, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM (SELECT coalesce(country, '') AS country,
             CASE WHEN coalesce(date, '') = '' THEN 'missing'
                  WHEN length(date) < 4 THEN 'short'
                  WHEN NOT regexp_matches(date, '^[0-9]{4}') THEN 'not_numeric'
                  WHEN left(date, 4) < '1950' THEN 'too_early'
                  WHEN left(date, 4) > '2026' THEN 'too_late'
                  WHEN length(date) = 4 THEN 'year'
                  WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}')
                       AND right(date, 2) BETWEEN '01' AND '12' THEN 'month'
                  WHEN CAST(TRY_CAST(date AS DATE) AS VARCHAR) = date AND length(date) = 10 THEN 'day'
                  ELSE 'odd_tail' END AS date_class
      FROM (${parts/releases}))
GROUP BY country, date_class
