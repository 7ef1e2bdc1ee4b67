SELECT CAST(grouping(instrument, decade, country_code) AS INTEGER) AS level, instrument, decade, country_code,
       count(*) AS recordings, count(DISTINCT recording_name) AS titles
FROM (SELECT *, CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade FROM instrument_trends)
GROUP BY CUBE (instrument, decade, country_code) HAVING count(*) > 0
