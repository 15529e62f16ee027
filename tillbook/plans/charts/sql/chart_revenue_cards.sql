-- uses: site_orders
WITH weeks AS (
    SELECT location_name, date_trunc('week', utc_time)::DATE AS week_start, sum(total_amount)::BIGINT AS cents
    FROM site_orders GROUP BY ALL
)
SELECT w.location_name, w.week_start, (w.cents * 0.01)::DECIMAL(18, 2) AS value_dollars,
       (coalesce(p.cents, 0) * 0.01)::DECIMAL(18, 2) AS previous_dollars,
       CASE WHEN p.cents > 0 THEN 100 * (w.cents - p.cents) / p.cents END AS change_percent
FROM weeks w LEFT JOIN weeks p ON p.location_name = w.location_name AND p.week_start = w.week_start - 7
