SELECT order_item_id, order_id, source_name, total_price - quantity * unit_price AS difference,
       if(source_name <> 'doordash' AND difference > 0 AND difference < quantity, 'rounding', 'mismatch') AS kind
FROM pos_order_items
WHERE difference <> 0
