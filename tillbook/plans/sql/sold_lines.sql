-- The lines of completed orders. The site is null where the location is unknown.
SELECT i.*, l.name AS location_name
FROM pos_order_items i JOIN pos_orders o USING (order_id) LEFT JOIN pos_locations l USING (location_id)
WHERE o.status = 'completed'
