WITH hits AS (
    SELECT *, release_year - avg(release_year) OVER (PARTITION BY country_code, instrument_name) AS deviation
    FROM (${paginate_hits}) JOIN (${parts/listings}) USING (source_rank) WHERE is_valid),
by_page AS (
    SELECT country_code, instrument_name, count(*) AS size, sum(release_year) AS years, sum(deviation) AS page_deviation,
           sum(deviation * deviation) AS squares
    FROM hits GROUP BY country_code, instrument_name, page_index),
strata AS (
    SELECT country_code, instrument_name, CAST(sum(size) AS BIGINT) AS valid_hits, count(*) AS pages,
           sum(years) / sum(size) AS mean_year,
           pages / nullif(pages - 1, 0) * (valid_hits - 1) / valid_hits
               * sum(page_deviation * page_deviation) / nullif(sum(squares), 0) AS effect
    FROM by_page GROUP BY country_code, instrument_name)
SELECT * EXCLUDE (effect), if(effect < 1e-12, 0, effect) AS design_effect FROM strata
