SELECT source_rank, recording_id, recording_name, CAST(count(year) AS INTEGER) AS dated_releases, release_year,
       CASE WHEN release_year IS NULL THEN NULL WHEN bool_or(country = 'US') THEN 'US'
            ELSE coalesce(arg_min(country, release_pos) FILTER (country <> ''), 'US') END AS country_code
FROM (${parts/listings}) LEFT JOIN (${parts/releases}) USING (source_rank)
GROUP BY source_rank, recording_id, recording_name, release_year
