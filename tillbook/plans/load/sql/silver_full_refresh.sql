-- uses: rebuilt_orders
SELECT l.source_name, l.source_location_id, l.name AS location_name, count(raw_id) AS order_count,
       coalesce(sum(total_amount), 0)::BIGINT AS total_amount, count(*) FILTER (has_metadata) AS orders_with_metadata,
       coalesce(sum(lines), 0)::BIGINT AS line_count, coalesce(sum(line_total), 0)::BIGINT AS line_total
FROM pos_locations l LEFT JOIN rebuilt_orders USING (location_id)
GROUP BY 1, 2, 3
