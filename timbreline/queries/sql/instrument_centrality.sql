WITH RECURSIVE credited AS (${parts/credits}),
arcs AS (
    SELECT a.instrument, b.instrument AS neighbour, count(*) / sum(count(*)) OVER (PARTITION BY a.instrument) AS part
    FROM credited a JOIN credited b USING (source_rank) WHERE a.instrument <> b.instrument
    GROUP BY a.instrument, b.instrument),
nodes AS (SELECT instrument, count(*) AS partners FROM arcs GROUP BY instrument),
scores AS (
    SELECT 0 AS step, instrument, 1 / (SELECT count(*) FROM nodes) AS score FROM nodes
    UNION ALL
    SELECT step + 1, neighbour, 0.15 / (SELECT count(*) FROM nodes) + 0.85 * sum(score * part)
    FROM scores JOIN arcs USING (instrument) WHERE step < 20 GROUP BY step, neighbour)
SELECT instrument, partners, score FROM nodes JOIN scores USING (instrument) WHERE step = 20
