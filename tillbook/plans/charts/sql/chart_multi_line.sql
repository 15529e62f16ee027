-- uses: site_orders
WITH sales AS (
    SELECT account_id, utc_time::DATE AS order_date, fulfillment_method AS method, total_amount * 0.01 AS dollars
    FROM site_orders
), days AS (
    SELECT account_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM sales GROUP BY account_id
)
SELECT account_id, order_date,
       sum(if(method = 'DELIVERY', dollars, 0))::DECIMAL(18, 2) AS delivery,
       sum(if(method = 'PICKUP', dollars, 0))::DECIMAL(18, 2) AS pickup,
       sum(if(method = 'DINE_IN', dollars, 0))::DECIMAL(18, 2) AS dine_in,
       sum(if(method NOT IN ('DELIVERY', 'PICKUP', 'DINE_IN'), dollars, 0))::DECIMAL(18, 2) AS other_methods
FROM days LEFT JOIN sales USING (account_id, order_date)
GROUP BY account_id, order_date
