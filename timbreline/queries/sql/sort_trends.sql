SELECT row_number() OVER (ORDER BY instrument_name, release_year NULLS LAST) - 1 AS load_pos,
       instrument_name, release_year
FROM staged_recordings
