-- uses: completed_orders
SELECT source_name, count(*) AS order_count, sum(total_amount)::BIGINT AS revenue,
       revenue / order_count AS average_order_value
FROM completed_orders
GROUP BY source_name
