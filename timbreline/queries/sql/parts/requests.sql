-- Each request once, with its answer if that is usable.
SELECT * EXCLUDE (body),
       CASE WHEN http_status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN from_json(body, '{"recording-count": "BIGINT", "recording-list": [{"id": "VARCHAR", "title": "VARCHAR",
                                   "release-list": [{"date": "VARCHAR", "country": "VARCHAR"}]}]}') END AS answer
FROM (SELECT DISTINCT * FROM search_pages)
