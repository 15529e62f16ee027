-- uses: logged_statements
SELECT metadata_key, count(*) AS use_count, count(DISTINCT message_id) AS message_count,
       count(DISTINCT account_id) AS account_count, max(created_at) AS last_used,
       metadata_key IN ('payment_type', 'card_brand', 'delivery_fee', 'service_fee', 'commission', 'business_date',
                        'server_name', 'revenue_center') AS in_view
FROM (SELECT *, unnest(regexp_extract_all(text, '(?i:metadata)[\s\pZ]*->>[\s\pZ]*''(\w+)''', 1)) AS metadata_key
      FROM logged_statements)
GROUP BY metadata_key
