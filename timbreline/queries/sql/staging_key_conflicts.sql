WITH claimed AS (
    SELECT country_code, first(country_code) OVER claims AS owner_country, row_number() OVER claims AS turn,
           count(*) OVER (PARTITION BY country_code) AS kept
    FROM (${stratified_sample})
    WINDOW claims AS (PARTITION BY recording_id, instrument_name ORDER BY country_rank, country_seq))
SELECT country_code, owner_country, count(*) AS lost, count(*) / kept AS lost_share
FROM claimed WHERE turn > 1 GROUP BY country_code, owner_country, kept
