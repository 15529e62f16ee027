-- uses: judged_orders
SELECT source_order_id, source_location_id, created_at, closed_at, status, fulfillment_method,
       subtotal, tax_amount, tip_amount, total_amount
FROM judged_orders
WHERE source_name = 'doordash' AND is_latest AND reason IS NULL
