-- uses: order_metadata_fields, current_order_ids
WITH updates AS (
    SELECT order_id,
           nullif(json_merge_patch('{}', to_json(f), '{"source_name": null, "source_order_id": null}')::VARCHAR, '{}')
               AS fresh
    FROM order_metadata_fields f JOIN current_order_ids USING (source_name, source_order_id)
), updated AS (
    SELECT order_id, fresh IS NOT NULL AS replaced, coalesce(fresh, metadata) AS text,
           CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM pos_orders LEFT JOIN updates USING (order_id)
)
SELECT order_id, replaced,
       coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), '') AS metadata_keys,
       doc ->> '$.payment_type' AS payment_type, doc ->> '$.commission' AS commission, text AS metadata
FROM updated
