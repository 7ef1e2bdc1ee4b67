WITH counts AS (SELECT instrument, release_year, count(*) AS recordings FROM instrument_trends GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(recordings), 0) / 5 FROM counts past
               WHERE past.instrument = counts.instrument
                 AND past.release_year BETWEEN counts.release_year - 5 AND counts.release_year - 1) AS baseline
    FROM counts WHERE release_year BETWEEN 1955 AND 2026)
SELECT *, (recordings - baseline) / sqrt(greatest(baseline, 1)) AS score FROM compared WHERE score >= 3
