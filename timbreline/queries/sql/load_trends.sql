SELECT * FROM (${trend_rows})
WHERE recording_name IS NOT NULL AND country_code IS NOT NULL AND release_year BETWEEN 0 AND 65535
