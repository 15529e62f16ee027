-- uses: site_orders
WITH zoned AS (
    SELECT *, zone IS NULL AS fallback, timezone(coalesce(zone, 'UTC'), created_at::TIMESTAMPTZ) AS local_time
    FROM site_orders LEFT JOIN (SELECT name AS zone FROM pg_timezone_names()) ON zone = timezone
), hourly AS (
    SELECT location_name, local_time::DATE AS local_date, hour(local_time)::INTEGER AS local_hour,
           count(*) AS orders, sum(total_amount) AS amount, count(*) FILTER (fallback) AS fallbacks
    FROM zoned GROUP BY ALL
)
SELECT location_name, local_date, sum(orders)::BIGINT AS order_count, sum(amount)::BIGINT AS revenue,
       sum(fallbacks)::BIGINT AS fallback_orders, first(local_hour ORDER BY orders DESC, local_hour) AS busiest_hour
FROM hourly
GROUP BY location_name, local_date
