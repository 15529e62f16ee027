-- Completed orders, wherever they were placed.
SELECT *, timezone('UTC', created_at::TIMESTAMPTZ) AS utc_time FROM pos_orders WHERE status = 'completed'
