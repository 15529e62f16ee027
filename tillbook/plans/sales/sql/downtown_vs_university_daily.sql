-- uses: site_orders
SELECT utc_time::DATE AS order_date,
       sum(if(location_name ILIKE '%downtown%', total_amount, 0))::BIGINT AS downtown_revenue,
       sum(if(location_name ILIKE '%university%', total_amount, 0))::BIGINT AS university_revenue,
       downtown_revenue - university_revenue AS difference
FROM site_orders
WHERE location_name ILIKE '%downtown%' OR location_name ILIKE '%university%'
GROUP BY 1
