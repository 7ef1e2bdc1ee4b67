SELECT country_code, instrument_name, count(*) AS hits, CAST(ceil(count(*) / 100) AS BIGINT) AS pages,
       CAST(count(*) - 100 * (ceil(count(*) / 100) - 1) AS INTEGER) AS last_page_hits
FROM (${stratum_hits}) GROUP BY country_code, instrument_name
