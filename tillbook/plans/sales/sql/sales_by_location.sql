-- uses: site_orders
SELECT location_name, count(*) AS order_count, sum(total_amount)::BIGINT AS revenue,
       (revenue * 0.01)::DECIMAL(18, 2) AS revenue_dollars, coalesce(sum(quantity), 0)::BIGINT AS units
FROM site_orders
LEFT JOIN (SELECT order_id, sum(quantity) AS quantity FROM pos_order_items GROUP BY ALL) USING (order_id)
GROUP BY location_name
