-- uses: site_orders
SELECT site_group, count(DISTINCT location_name) AS site_count, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0)::BIGINT AS revenue, revenue / nullif(site_count, 0) AS revenue_per_site
FROM (VALUES ('Downtown'), ('Airport')) kinds(site_group)
LEFT JOIN site_orders ON location_name ILIKE '%' || site_group || '%'
GROUP BY site_group
