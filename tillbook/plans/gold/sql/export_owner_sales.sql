WITH owned AS (
    SELECT account_id, date_trunc('month', timezone('UTC', o.created_at))::DATE AS month_start, order_id,
           total_amount, name
    FROM pos_orders o JOIN pos_locations USING (location_id)
), records AS (
    SELECT account_id, month_start, 'orders' AS dataset, order_id, total_amount AS cents, name FROM owned
    UNION ALL
    SELECT account_id, month_start, 'order_items', order_id, total_price, item_name
    FROM owned JOIN pos_order_items USING (order_id)
)
SELECT account_id, month_start, dataset, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       (sum(cents)::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS amount_dollars, count(DISTINCT name) AS name_count
FROM records
GROUP BY ALL
