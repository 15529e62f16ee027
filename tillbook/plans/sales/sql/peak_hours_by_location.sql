-- uses: site_orders
SELECT location_name, hour(utc_time)::INTEGER AS hour_of_day, sum(total_amount)::BIGINT AS revenue,
       count(*) AS order_count
FROM site_orders
GROUP BY 1, 2
QUALIFY revenue = max(revenue) OVER (PARTITION BY location_name)
