-- uses: completed_orders
SELECT h::INTEGER AS hour_of_day, count(order_id) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM range(24) hours(h) LEFT JOIN (FROM completed_orders WHERE utc_time::DATE = DATE '2025-01-03') ON hour(utc_time) = h
GROUP BY h
