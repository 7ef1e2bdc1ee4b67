SELECT search_no, count(source_rank) AS match_count
FROM (VALUES (1), (2), (3), (4)) numbers (search_no) LEFT JOIN (${search_recordings}) USING (search_no)
GROUP BY search_no
