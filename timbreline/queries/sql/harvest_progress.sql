SELECT instrument_name, CAST(count(page_index) AS INTEGER) AS recordings_fetched,
       CAST(coalesce(100 * max(page_index), 0) AS INTEGER) AS last_offset,
       true AS completed, TIMESTAMP '2026-04-01 00:00:00' AS last_updated
FROM saved_instruments LEFT JOIN (${stratified_sample}) USING (instrument_name) GROUP BY instrument_name
