-- Each page's payload size and digest, and whether an archive stores it or refers to another page.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY html) AS last_page
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_page, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_page, NULL) AS refers_to
FROM payloads
