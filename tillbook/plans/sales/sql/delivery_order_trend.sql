-- uses: completed_orders
WITH deliveries AS (
    SELECT utc_time::DATE AS order_date, total_amount FROM completed_orders WHERE fulfillment_method = 'DELIVERY'
), days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM deliveries
)
SELECT order_date, count(total_amount) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue,
       avg(count(total_amount)) OVER (ORDER BY order_date ROWS 6 PRECEDING) AS trailing_average
FROM days LEFT JOIN deliveries USING (order_date)
GROUP BY order_date
