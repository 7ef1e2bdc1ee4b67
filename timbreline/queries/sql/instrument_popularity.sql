SELECT instrument_name, CAST(row_number() OVER (ORDER BY catalog_rank) AS INTEGER) AS catalog_pos,
       coalesce(ids, 0) AS recordings,
       CAST(row_number() OVER (ORDER BY coalesce(ids, 0) DESC, catalog_rank) AS INTEGER) AS usage_rank,
       instrument_name IN (SELECT instrument_name FROM saved_instruments) AS is_saved
FROM (${parts/known_instruments})
LEFT JOIN (SELECT instrument_name, count(DISTINCT id) AS ids
           FROM recording_corpus JOIN (${parts/entries}) USING (source_rank) WHERE id <> '' GROUP BY ALL)
    USING (instrument_name)
