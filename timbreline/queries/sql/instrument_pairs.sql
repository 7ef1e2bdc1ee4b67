WITH credited AS (SELECT *, count(*) OVER (PARTITION BY instrument) AS own FROM (${parts/credits}))
SELECT a.instrument AS instrument_a, b.instrument AS instrument_b, count(*) AS together,
       a.own AS recordings_a, b.own AS recordings_b,
       count(*) * (SELECT count(DISTINCT source_rank) FROM credited) / (a.own * b.own) AS lift
FROM credited a JOIN credited b USING (source_rank) WHERE a.instrument < b.instrument
GROUP BY a.instrument, b.instrument, a.own, b.own HAVING count(*) >= 2
