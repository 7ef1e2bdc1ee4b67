WITH searches (search_no, country_code, wanted, official_only) AS (
    VALUES (1, 'US', 'piano', false), (2, 'GB', '14" frame drum', true), (3, 'JP', NULL, true), (4, 'BR', '', false))
SELECT search_no, source_rank, recording_id, title, count(*) OVER (PARTITION BY search_no) AS match_count
FROM (${parts/listings}) l JOIN (${parts/placements}) USING (source_rank) JOIN searches USING (country_code)
WHERE has_instrument AND (official OR NOT official_only)
  AND (coalesce(wanted, '') = ''
       OR EXISTS (SELECT 1 FROM (${parts/entries}) e WHERE e.source_rank = l.source_rank AND instrument_name = wanted))
