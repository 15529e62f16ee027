-- uses: conformed_lines, current_order_ids
WITH incoming AS (
    SELECT * FROM conformed_lines LEFT JOIN current_order_ids USING (source_name, source_order_id)
)
SELECT source_name, source_order_id, coalesce(order_id, '') AS stored_order_id, source_order_item_id,
       if(EXISTS (FROM pos_order_items s
           WHERE s.order_id = i.order_id AND s.source_order_item_id = i.source_order_item_id),
          'updated', 'inserted') AS action,
       item_name, category, quantity, unit_price, total_price
FROM incoming i
UNION ALL
SELECT s.source_name, o.source_order_id, s.order_id, source_order_item_id, 'kept',
       item_name, category, quantity, unit_price, total_price
FROM (FROM pos_order_items ANTI JOIN incoming USING (order_id, source_order_item_id)) s
LEFT JOIN pos_orders o USING (order_id)
