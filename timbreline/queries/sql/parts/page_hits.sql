-- Every hit of every usable page.
SELECT request_id, fetched_at, country_code, instrument_name, page_offset, recording_count, list_pos,
       hit.id AS recording_id, hit.title AS title, coalesce(hit.title, 'Unknown') AS recording_name,
       coalesce(hit."release-list", []) AS releases
FROM (SELECT * EXCLUDE (answer), answer."recording-count" AS recording_count, unnest(answer."recording-list") AS hit,
             generate_subscripts(answer."recording-list", 1) - 1 AS list_pos
      FROM (${parts/requests}) WHERE page_limit = 100)
