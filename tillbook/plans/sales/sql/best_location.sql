-- uses: site_orders
WITH totals AS (
    SELECT location_name, sum(total_amount)::BIGINT AS revenue, count(*) AS order_count FROM site_orders GROUP BY ALL
)
SELECT *, revenue - (SELECT max(revenue) FROM totals rest WHERE rest.revenue < best.revenue) AS lead_over_next
FROM totals best
WHERE revenue = (SELECT max(revenue) FROM totals)
