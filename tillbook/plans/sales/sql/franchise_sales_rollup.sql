-- uses: site_orders
SELECT CASE rolled_up WHEN 0 THEN 'site' WHEN 1 THEN 'state' WHEN 3 THEN 'account' ELSE 'total' END AS rollup_level,
       coalesce(t.account_id, '') AS account_id, coalesce(state, '') AS location_state,
       coalesce(t.location_name, '') AS location_name, franchise_name, order_count, revenue, trading_days
FROM (SELECT account_id, state, location_name, grouping(account_id, state, location_name) AS rolled_up,
             count(*) AS order_count, sum(total_amount)::BIGINT AS revenue,
             count(DISTINCT utc_time::DATE) AS trading_days
      FROM site_orders GROUP BY ROLLUP (account_id, state, location_name)) t
LEFT JOIN accounts USING (account_id)
WHERE order_count > 0
