SELECT instrument, recording_name, release_year, country_code,
       count(*) FILTER (NOT published) AS staged_rows, count(*) FILTER (published) AS published_rows
FROM (SELECT *, false AS published FROM (${trend_rows}) UNION ALL SELECT *, true FROM instrument_trends)
GROUP BY ALL HAVING staged_rows <> published_rows
