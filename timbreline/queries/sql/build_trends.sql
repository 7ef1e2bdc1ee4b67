SELECT instrument_name AS instrument, recording_name, release_year, country_code FROM (${parts/built_staging})
