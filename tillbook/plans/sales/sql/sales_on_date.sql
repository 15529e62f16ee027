-- uses: completed_orders
SELECT DATE '2025-01-02' AS order_date, count(*) AS order_count, coalesce(sum(subtotal), 0)::BIGINT AS subtotal,
       coalesce(sum(tax_amount), 0)::BIGINT AS tax_amount, coalesce(sum(tip_amount), 0)::BIGINT AS tip_amount,
       coalesce(sum(total_amount), 0)::BIGINT AS revenue
FROM completed_orders
WHERE utc_time::DATE = DATE '2025-01-02'
