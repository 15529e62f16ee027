-- uses: gold_orders
SELECT i.* EXCLUDE (source_order_item_id, record_created_at, record_updated_at),
       created_at AS order_created_at, status AS order_status, fulfillment_method, location_name, location_city
FROM pos_order_items i JOIN gold_orders USING (order_id)
