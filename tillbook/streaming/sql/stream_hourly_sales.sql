-- uses: site_orders
SELECT location_name, timezone('UTC', date_trunc('hour', utc_time)) AS hour_start,
       count(*) AS order_count, sum(total_amount)::BIGINT AS revenue
FROM (SELECT DISTINCT source_name, source_order_id, location_id, location_name, utc_time, total_amount FROM site_orders)
GROUP BY 1, 2
