-- Every raw row with its document, which is null unless the text is one complete JSON object.
SELECT raw_id, source_name, entity_type, source_entity_id, data, created_at AS landed_at,
       source_name IN ('doordash', 'square', 'toast') AS known_source,
       CASE WHEN json_valid(data) AND regexp_matches(data, '^\s*\{') THEN data::JSON END AS doc,
       row_number() OVER (PARTITION BY source_name, entity_type, source_entity_id
                          ORDER BY created_at DESC, raw_id DESC) = 1 AS is_latest
FROM raw_data
