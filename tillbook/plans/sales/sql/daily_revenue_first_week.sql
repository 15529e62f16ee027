-- uses: completed_orders
SELECT order_date, count(order_id) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue,
       (revenue * 0.01)::DECIMAL(18, 2) AS revenue_dollars
FROM (SELECT DATE '2025-01-01' + n::INTEGER AS order_date FROM range(7) days(n))
LEFT JOIN completed_orders ON utc_time::DATE = order_date
GROUP BY order_date
