-- The page sample. The including statement defines visible (listings), chosen (instruments),
-- countries (ranked, with totals) and settings (ratio, cap).
WITH sized AS (
    SELECT country_code, total, country_rank,
           greatest(1, least(floor(total * (SELECT CAST(ratio AS DOUBLE) FROM settings)),
                             (SELECT cap FROM settings))) AS target
    FROM countries),
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY country_code, instrument_name ORDER BY source_rank) - 1) // 100
                  AS page_index
    FROM visible JOIN (${parts/placements}) USING (source_rank) JOIN (${parts/entries}) USING (source_rank)
    JOIN sized USING (country_code) JOIN chosen USING (instrument_name)),
visited AS (
    SELECT *, row_number() OVER (
                  PARTITION BY country_code, instrument_name
                  ORDER BY md5(concat_ws(':', country_code, total, instrument_name, page_index)), source_rank)
                  AS stratum_seq
    FROM paged WHERE is_valid)
SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY instrument_order, stratum_seq) AS country_seq
FROM visited WHERE stratum_seq <= ceil(target / (SELECT count(*) FROM chosen))
