-- uses: landed_files as raw_data, rebuilt_orders
SELECT timezone('UTC', created_at)::DATE AS order_date, l.name AS location_name, l.source_name,
       count(*) AS order_count, sum(total_amount)::BIGINT AS revenue,
       sum(if(payment_type = 'CARD', total_amount, 0))::BIGINT AS card_revenue,
       coalesce(sum(units), 0)::BIGINT AS units, coalesce(sum(unknown_lines), 0)::BIGINT AS unknown_lines
FROM rebuilt_orders JOIN pos_locations l USING (location_id)
WHERE status = 'completed'
GROUP BY 1, 2, 3
