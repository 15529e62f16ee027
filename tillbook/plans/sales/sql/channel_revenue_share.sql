-- uses: completed_orders
SELECT *, (revenue * 0.01)::DECIMAL(18, 2) AS revenue_dollars,
       coalesce(round(100 * revenue / nullif(sum(revenue) OVER (), 0)), 0)::INTEGER AS share_percent
FROM (SELECT source_name, sum(total_amount)::BIGINT AS revenue FROM completed_orders GROUP BY ALL)
