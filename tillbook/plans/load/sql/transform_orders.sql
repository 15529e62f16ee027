-- uses: judged_orders
WITH incoming AS (SELECT * FROM judged_orders WHERE is_latest AND reason IS NULL)
SELECT source_name, source_order_id, coalesce(s.order_id, '') AS stored_order_id,
       if(s.order_id IS NULL, 'inserted', 'updated') AS action, i.location_id, i.created_at, i.closed_at,
       i.status, i.fulfillment_method, i.subtotal, i.tax_amount, i.tip_amount, i.total_amount
FROM incoming i LEFT JOIN pos_orders s USING (source_name, source_order_id)
UNION ALL
SELECT source_name, source_order_id, order_id, 'kept', location_id, created_at, closed_at,
       status, fulfillment_method, subtotal, tax_amount, tip_amount, total_amount
FROM pos_orders ANTI JOIN incoming USING (source_name, source_order_id)
