WITH RECURSIVE listed AS (
    SELECT * FROM (${parts/entries}) SEMI JOIN (${parts/known_instruments}) USING (instrument_name)),
lineups AS (SELECT list(instrument_name) AS members FROM listed GROUP BY source_rank),
picks AS (
    SELECT CAST([] AS VARCHAR[]) AS picked, CAST(0 AS BIGINT) AS new_rows
    UNION ALL
    SELECT * FROM (
        SELECT list_append(picked, name), count(*)
        FROM (SELECT picked, unnest(members) AS name FROM picks, lineups
              WHERE len(picked) < 30 AND NOT list_has_any(members, picked))
        GROUP BY picked, name ORDER BY count(*) DESC, name LIMIT 1))
SELECT CAST(len(picked) AS INTEGER) AS pick_no, picked[-1] AS instrument_name, new_rows,
       CAST(sum(new_rows) OVER (ORDER BY len(picked)) AS BIGINT) AS covered_rows
FROM picks WHERE len(picked) > 0
