WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY country_code, instrument_name ORDER BY source_rank) - 1 AS hit_pos
    FROM (${stratum_hits}) JOIN (${parts/ranked_countries}) USING (country_code))
SELECT country_code, instrument_name, source_rank, hit_pos, hit_pos // 100 AS page_index,
       dense_rank() OVER (PARTITION BY country_code, instrument_name
                          ORDER BY md5(concat_ws(':', country_code, total, instrument_name, hit_pos // 100)))
           AS page_order
FROM placed
