WITH retired AS (
    SELECT recording_id AS retired_id, instrument_name, releases,
           regexp_replace(regexp_replace(lower(title), '^ +| +$', '', 'g'), ' +', ' ', 'g') AS clean_title
    FROM (${parts/page_hits}) ANTI JOIN recording_corpus ON id = recording_id WHERE recording_id <> ''),
matches AS (
    SELECT retired_id, recording_id, count(DISTINCT (date, country)) AS shared, min(source_rank) AS first_rank
    FROM (SELECT * EXCLUDE (releases), unnest(releases, recursive := true) FROM retired)
    JOIN (${parts/listings}) USING (clean_title) JOIN (${parts/entries}) USING (source_rank, instrument_name)
    JOIN (${parts/releases}) USING (source_rank, date, country)
    WHERE recording_id <> '' AND instrument_name <> '' AND clean_title <> '' AND date <> '' AND country <> ''
    GROUP BY ALL)
SELECT retired_id, sightings, count(recording_id) AS candidates,
       first(recording_id ORDER BY shared DESC, first_rank) AS current_id, coalesce(max(shared), 0) AS shared_releases
FROM (SELECT retired_id, count(*) AS sightings FROM retired GROUP BY ALL) LEFT JOIN matches USING (retired_id)
GROUP BY retired_id, sightings
