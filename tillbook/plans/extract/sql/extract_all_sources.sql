-- uses: feed_elements
SELECT source_name, entity_type, source_entity_id, file_id, element_no, arrived_at AS created_at, data
FROM feed_elements
WHERE source_entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_name, entity_type, source_entity_id
                           ORDER BY arrived_at DESC, file_id DESC, element_no DESC) = 1
