-- uses: site_orders
SELECT location_name,
       (sum(if(source_name = 'doordash', total_amount, 0)) * 0.01)::DECIMAL(18, 2) AS doordash,
       (sum(if(source_name = 'square', total_amount, 0)) * 0.01)::DECIMAL(18, 2) AS square,
       (sum(if(source_name = 'toast', total_amount, 0)) * 0.01)::DECIMAL(18, 2) AS toast
FROM site_orders
WHERE source_name IN ('doordash', 'square', 'toast')
GROUP BY location_name
