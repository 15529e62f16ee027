SELECT 'pos_locations' AS table_name, location_id AS row_id, account_id AS missing_id, NULL::BIGINT AS amount
FROM pos_locations ANTI JOIN accounts USING (account_id)
UNION ALL
SELECT 'pos_orders', order_id, location_id, total_amount FROM pos_orders ANTI JOIN pos_locations USING (location_id)
UNION ALL
SELECT 'pos_order_items', order_item_id, order_id, total_price FROM pos_order_items
ANTI JOIN pos_orders USING (order_id)
