-- uses: raw_documents
WITH documents AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, entity_type) AS documents FROM raw_documents
    WHERE doc IS NOT NULL
), members AS (
    SELECT raw_id, source_name, entity_type, landed_at, documents, unnest(json_keys(doc)) AS field_name,
           unnest(json_type(doc, '$.*')) AS kind, generate_subscripts(json_keys(doc), 1) AS position
    FROM documents
)
SELECT source_name, entity_type, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS row_count, min(landed_at) AS first_seen, max(landed_at) AS last_seen,
       count(*) / max(documents) AS presence
FROM (FROM members QUALIFY position = max(position) OVER (PARTITION BY raw_id, field_name))
GROUP BY 1, 2, 3, 4
