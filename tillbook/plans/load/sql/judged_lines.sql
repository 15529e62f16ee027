-- The lines of accepted orders, each with the reason for which its order's lines are rejected, if any.
-- uses: raw_order_lines, judged_orders
WITH sent AS (
    SELECT l.raw_id, l.source_name, o.source_order_id, item_id,
           row_number() OVER (PARTITION BY l.raw_id ORDER BY position)::INTEGER AS line_no,
           CASE l.source_name WHEN 'doordash' THEN o.source_order_id || '_' || item_id
                              WHEN 'square' THEN nullif(line ->> '$.uid', '')
                              ELSE nullif(line ->> '$.guid', '') END AS source_order_item_id,
           CASE l.source_name WHEN 'doordash' THEN json_extract(line, '$.quantity')::VARCHAR
                              WHEN 'square' THEN trim(line ->> '$.quantity', ' ')
                              ELSE coalesce(nullif(json_extract(line, '$.quantity')::VARCHAR, 'null'), '0') END
                                  AS quantity_text,
           CASE l.source_name WHEN 'doordash' THEN json_extract(line, '$.unit_price')::VARCHAR
                              WHEN 'square' THEN coalesce(nullif(line ->> '$.gross_sales_money.amount', ''), '0')
                              ELSE coalesce(nullif(json_extract(line, '$.price')::VARCHAR, 'null'), '0') END
                                  AS price_text
    FROM raw_order_lines l JOIN judged_orders o USING (raw_id)
    WHERE o.is_latest AND o.reason IS NULL AND (l.source_name <> 'toast' OR item_id IS NOT NULL)
), typed AS (
    SELECT *, CASE WHEN regexp_full_match(quantity_text, '[+-]?[0-9]+')
            THEN try_cast(quantity_text AS INTEGER) END AS quantity,
              CASE WHEN regexp_full_match(price_text, '-?[0-9]+') THEN try_cast(price_text AS BIGINT) END AS amount
    FROM sent
)
SELECT *, CASE WHEN bool_or(item_id IS NULL OR source_order_item_id IS NULL) OVER whole_order THEN 'missing_item_id'
               WHEN bool_or(quantity IS NULL OR amount IS NULL) OVER whole_order THEN 'bad_quantity' END AS reason
FROM typed
WINDOW whole_order AS (PARTITION BY raw_id)
