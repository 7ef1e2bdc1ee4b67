SELECT country_code, instrument_name,
       CAST(row_number() OVER (PARTITION BY country_code, instrument_name
                               ORDER BY md5(concat_ws(':', country_code, instrument_name, recording_id)), recording_id)
            AS INTEGER) AS sample_pos,
       recording_id
FROM (SELECT DISTINCT country_code, instrument_name, recording_id
      FROM (${stratum_hits}) JOIN (${parts/listings}) USING (source_rank) WHERE is_valid)
QUALIFY sample_pos <= 167
