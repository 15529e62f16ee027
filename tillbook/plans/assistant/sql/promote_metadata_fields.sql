-- uses: logged_statements, sql_field_usage, orders_with_metadata
WITH promoted AS (
    SELECT min(metadata_key) AS field_name
    FROM sql_field_usage
    WHERE 5 * message_count >= (
              SELECT count(*) FROM logged_statements
              WHERE regexp_matches(text, '(?i:metadata)[\s\pZ]*->>[\s\pZ]*''\w+''')
          )
      AND NOT regexp_full_match(
              lower(metadata_key),
              'order_id|source_name|source_order_id|created_at|closed_at|status|fulfillment_method|subtotal|'
              || '(tax|tip|total)_amount|location_(name|city|state)|payment_type|card_brand|(delivery|service)_fee|'
              || 'commission|business_date|server_name|revenue_center'
          )
    GROUP BY lower(metadata_key)
)
SELECT order_id, field_name, o.source_name, json_extract_string(doc, '$."' || field_name || '"') AS field_value
FROM orders_with_metadata o JOIN pos_locations USING (location_id), promoted
WHERE field_value IS NOT NULL
