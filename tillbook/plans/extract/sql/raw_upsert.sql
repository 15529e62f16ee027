-- uses: extract_all_sources
WITH stored AS (
    SELECT *, count(*) OVER entity AS versions
    FROM raw_data
    WINDOW entity AS (PARTITION BY source_name, entity_type, source_entity_id)
    QUALIFY row_number() OVER (entity ORDER BY created_at DESC, raw_id DESC) = 1
)
SELECT source_name, entity_type, source_entity_id,
       CASE WHEN s.raw_id IS NULL THEN 'inserted'
            WHEN i.created_at >= s.created_at THEN 'updated' ELSE 'kept' END AS action,
       greatest(i.created_at, s.created_at) AS created_at,
       s.raw_id AS stored_raw_id, coalesce(s.versions, 0) AS stored_versions,
       CASE WHEN action = 'kept' THEN s.data ELSE i.data END AS data
FROM stored s FULL JOIN extract_all_sources i USING (source_name, entity_type, source_entity_id)
