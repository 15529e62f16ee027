-- Every export file with its document, which is null unless the body is one complete JSON object.
SELECT *, source_name IN ('doordash', 'square', 'toast') AS known_source,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS doc
FROM feed_files
