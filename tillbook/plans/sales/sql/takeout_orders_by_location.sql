-- uses: site_orders
SELECT location_name, count(*) FILTER (fulfillment_method = 'PICKUP') AS takeout_orders,
       sum(if(fulfillment_method = 'PICKUP', total_amount, 0))::BIGINT AS takeout_revenue,
       takeout_orders / count(*) AS takeout_share
FROM site_orders
GROUP BY location_name
