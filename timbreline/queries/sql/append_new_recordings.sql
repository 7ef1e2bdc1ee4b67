WITH batch AS (
    SELECT recording_id, instrument_name, recording_name, release_year, country_code
    FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank) JOIN (${parts/placements}) USING (source_rank)
    JOIN saved_instruments USING (instrument_name)
    WHERE is_valid AND country_code = 'US'
    QUALIFY row_number() OVER (PARTITION BY recording_id, instrument_name ORDER BY source_rank) = 1)
SELECT *, false AS is_new FROM staged_recordings
UNION ALL
SELECT *, true FROM batch ANTI JOIN staged_recordings USING (recording_id, instrument_name)
