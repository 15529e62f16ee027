-- uses: orders_with_metadata
SELECT order_id, source_name, coalesce(lines, 0) AS line_count, (subtotal - coalesce(price, 0))::BIGINT AS line_gap,
       total_amount - subtotal - tax_amount - tip_amount
           - if(json_type(doc, '$.delivery_fee') IN ('BIGINT', 'UBIGINT'), (doc ->> '$.delivery_fee')::BIGINT, 0)
               AS total_gap
FROM orders_with_metadata
LEFT JOIN (SELECT order_id, count(*) AS lines, sum(total_price) AS price FROM pos_order_items GROUP BY ALL)
    USING (order_id)
WHERE line_gap <> 0 OR total_gap <> 0
