WITH copies AS (
    SELECT *, (SELECT count(*) FROM pos_order_items i WHERE i.order_id = o.order_id) AS lines,
           row_number() OVER (PARTITION BY source_name, source_order_id ORDER BY record_created_at DESC,
               order_id DESC) > 1 AS removed
    FROM pos_orders o
)
SELECT source_name, source_order_id, max(order_id) FILTER (NOT removed) AS order_id,
       max(lines) FILTER (NOT removed) AS kept_lines, count(*) FILTER (removed) AS removed_orders,
       sum(if(removed, lines, 0))::BIGINT AS removed_lines, sum(if(removed, total_amount, 0))::BIGINT AS removed_amount
FROM copies
GROUP BY source_name, source_order_id
