-- uses: judged_orders
SELECT source_name, source_order_id, raw_id, source_location_id, created_at, closed_at, status, fulfillment_method,
       subtotal, tax_amount, tip_amount, total_amount
FROM judged_orders
WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY source_name, source_order_id ORDER BY landed_at DESC, raw_id DESC) = 1
