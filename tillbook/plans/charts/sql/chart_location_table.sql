WITH sites AS (
    SELECT l.name AS location_name, count(*) AS order_count,
           count(*) FILTER (status IN ('cancelled', 'voided', 'deleted')) AS lost_orders,
           (sum(if(status = 'completed', total_amount, 0)) * 0.01)::DECIMAL(18, 2) AS revenue_dollars,
           (sum(if(status = 'completed', tip_amount, 0)) * 0.01)::DECIMAL(18, 2) AS tip_dollars,
           avg(epoch_us(closed_at) - epoch_us(o.created_at))
               FILTER (status = 'completed' AND closed_at >= o.created_at) / 60e6 AS average_minutes
    FROM pos_orders o JOIN pos_locations l USING (location_id)
    GROUP BY l.name
)
SELECT row_number() OVER (ORDER BY revenue_dollars DESC, location_name) AS row_no, * FROM sites
