-- uses: judged_locations, judged_orders, judged_lines
SELECT raw_id, source_name, source_location_id AS source_entity_id, 'locations' AS step, reason
FROM judged_locations WHERE reason IS NOT NULL
UNION
SELECT raw_id, source_name, source_order_id, 'orders', reason FROM judged_orders WHERE is_latest AND reason IS NOT NULL
UNION
SELECT raw_id, source_name, source_order_id, 'order_items', reason FROM judged_lines WHERE reason IS NOT NULL
