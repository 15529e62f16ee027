-- Completed orders at known locations.
SELECT o.*, l.name AS location_name, l.account_id, l.state, l.timezone,
       timezone('UTC', o.created_at::TIMESTAMPTZ) AS utc_time
FROM pos_orders o JOIN pos_locations l USING (location_id)
WHERE o.status = 'completed'
