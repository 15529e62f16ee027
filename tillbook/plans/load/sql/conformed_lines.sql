-- The accepted lines of all sources.
-- uses: judged_lines, square_variations
SELECT l.source_name, source_order_id, line_no, source_order_item_id,
       coalesce(c.name, '') AS item_name, coalesce(c.category, 'Unknown') AS category, quantity,
       CASE WHEN l.source_name = 'doordash' THEN amount
            WHEN l.source_name = 'square' AND v.price <> 0 THEN v.price
            WHEN quantity > 0 THEN (amount - (amount % quantity + quantity) % quantity) // quantity
            ELSE 0 END AS unit_price,
       CASE WHEN l.source_name = 'doordash' THEN amount * quantity ELSE amount END AS total_price
FROM judged_lines l
LEFT JOIN item_catalog c ON c.source_name = l.source_name AND c.item_id = l.item_id
LEFT JOIN square_variations v ON v.variation_id = l.item_id
WHERE reason IS NULL
