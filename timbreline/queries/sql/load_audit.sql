SELECT CASE grouping(instrument) WHEN 0 THEN 'instrument' ELSE 'all' END AS level, instrument,
       count(*) FILTER (NOT published) AS staged, count(*) FILTER (published) AS loaded, loaded - staged AS difference
FROM (SELECT instrument_name AS instrument, false AS published FROM staged_recordings
      UNION ALL SELECT instrument, true FROM instrument_trends)
GROUP BY ROLLUP (instrument)
