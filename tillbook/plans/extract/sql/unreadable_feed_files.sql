-- uses: feed_documents
SELECT file_id, source_name, file_name, arrived_at,
       CASE WHEN NOT known_source THEN 'unknown_source'
            WHEN NOT regexp_matches(body, '\S') THEN 'empty' ELSE 'malformed' END AS reason,
       strlen(body) AS body_bytes
FROM feed_documents
WHERE doc IS NULL OR NOT known_source
