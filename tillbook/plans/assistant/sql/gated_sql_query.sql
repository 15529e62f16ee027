WITH sales AS (
    SELECT order_id, city, count(*) OVER (PARTITION BY city) AS city_orders
    FROM pos_orders JOIN pos_locations USING (location_id)
    WHERE status = 'completed'
)
SELECT city AS location_city, category, count(DISTINCT order_id) AS orders_with_category,
       sum(total_price)::BIGINT AS revenue,
       city_orders, orders_with_category / city_orders AS attach_rate
FROM sales JOIN pos_order_items USING (order_id)
GROUP BY city, category, city_orders
