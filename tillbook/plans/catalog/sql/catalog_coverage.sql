SELECT i.source_name, date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month_start,
       count(*) AS line_count,
       count(*) FILTER (item_name = '') AS unnamed_lines,
       count(*) FILTER (category IN ('', 'Unknown')) AS uncategorized_lines,
       sum(total_price)::BIGINT AS revenue,
       sum(if(item_name = '', total_price, 0))::BIGINT AS unnamed_revenue,
       unnamed_revenue / nullif(revenue, 0) AS unnamed_share
FROM pos_order_items i JOIN pos_orders o USING (order_id)
WHERE o.status = 'completed'
GROUP BY 1, 2
