SELECT instrument_name AS instrument, release_year, count(*) AS recordings
FROM (SELECT recording_id, instrument_name, min(release_year) AS release_year
      FROM (${parts/listings}) JOIN (${parts/entries}) USING (source_rank)
      JOIN saved_instruments USING (instrument_name)
      WHERE is_valid GROUP BY ALL)
GROUP BY ALL
