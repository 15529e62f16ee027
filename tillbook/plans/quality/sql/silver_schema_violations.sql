WITH cells AS (
    FROM (SELECT 'pos_locations' AS table_name, location_id AS row_id, COLUMNS(*)::VARCHAR FROM pos_locations)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    UNION ALL
    FROM (SELECT 'pos_orders' AS table_name, order_id AS row_id, COLUMNS(* EXCLUDE (metadata))::VARCHAR FROM pos_orders)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
    UNION ALL
    FROM (SELECT 'pos_order_items' AS table_name, order_item_id AS row_id, COLUMNS(*)::VARCHAR FROM pos_order_items)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_id))))
)
SELECT table_name, row_id, column_name,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN trim(value, ' ') = '' THEN 'blank'
            WHEN column_name IN ('location_id', 'account_id', 'order_id', 'order_item_id')
                 AND NOT regexp_full_match(value, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}') THEN 'bad_uuid'
            WHEN column_name = 'source_name' AND value NOT IN ('doordash', 'square', 'toast')
                 OR column_name = 'status' AND value NOT IN ('completed', 'cancelled', 'voided', 'deleted')
                     THEN 'unknown_value'
       END AS problem
FROM cells
WHERE problem IS NOT NULL
