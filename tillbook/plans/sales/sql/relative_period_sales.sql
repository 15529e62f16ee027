SELECT period_name, period_start, period_end, count(order_id) AS order_count,
       coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM (VALUES ('today', TIMESTAMPTZ '2025-01-10 00:00:00Z', TIMESTAMPTZ '2025-01-10 18:00:00Z'),
             ('yesterday', TIMESTAMPTZ '2025-01-09 00:00:00Z', TIMESTAMPTZ '2025-01-10 00:00:00Z'),
             ('this_week', TIMESTAMPTZ '2025-01-06 00:00:00Z', TIMESTAMPTZ '2025-01-10 18:00:00Z'),
             ('last_month', TIMESTAMPTZ '2024-12-01 00:00:00Z', TIMESTAMPTZ '2025-01-01 00:00:00Z'))
     periods(period_name, period_start, period_end)
LEFT JOIN (FROM pos_orders WHERE status = 'completed') ON created_at >= period_start AND created_at < period_end
GROUP BY ALL
