-- The last loaded copy of every stored order.
SELECT source_name, source_order_id, arg_max(order_id, (record_created_at, order_id)) AS order_id
FROM pos_orders GROUP BY ALL
