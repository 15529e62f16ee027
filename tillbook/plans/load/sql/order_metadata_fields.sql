-- uses: raw_documents
WITH readable AS (
    SELECT * FROM raw_documents WHERE is_latest AND known_source AND doc IS NOT NULL
), payments AS (
    SELECT source_name, nullif(doc ->> '$.order_id', '') AS source_entity_id,
           arg_max(doc, (landed_at, raw_id)) AS payment
    FROM readable WHERE source_name = 'square' AND entity_type = 'payment' GROUP BY 1, 2
), orders AS (
    SELECT source_name, source_entity_id AS source_order_id, payment,
           CASE WHEN source_name = 'doordash' THEN doc END AS doordash,
           CASE WHEN source_name = 'toast' THEN doc END AS toast,
           CASE WHEN (payment ->> '$.source_type') = 'CARD' THEN json_extract(payment, '$.card_details') END AS card,
           toast ->> '$.checks[0].payments[0].type' AS toast_type
    FROM readable LEFT JOIN payments USING (source_name, source_entity_id)
    WHERE entity_type = 'order'
), typed AS (
    SELECT *,
           [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS BIGINT) END
            FOR v IN json_extract(doordash, ['$.delivery_fee', '$.service_fee', '$.commission', '$.merchant_payout'])]
                AS fees,
           [CASE WHEN json_type(v) = 'BOOLEAN' THEN v::VARCHAR = 'true' END
            FOR v IN json_extract(doordash, ['$.contains_alcohol', '$.is_catering'])] AS flags
    FROM orders
)
SELECT source_name, source_order_id,
       fees[1] AS delivery_fee, fees[2] AS service_fee, fees[3] AS commission, fees[4] AS merchant_payout,
       nullif(doordash ->> '$.pickup_time', '') AS pickup_time,
       nullif(doordash ->> '$.delivery_time', '') AS delivery_time,
       flags[1] AS contains_alcohol, flags[2] AS is_catering,
       nullif(coalesce(payment ->> '$.source_type', if(toast_type = 'CREDIT', 'CARD', toast_type)), '') AS payment_type,
       upper(nullif(coalesce(card ->> '$.card.card_brand', toast ->> '$.checks[0].payments[0].cardType'), ''))
           AS card_brand,
       nullif(card ->> '$.entry_method', '') AS entry_method,
       nullif(toast ->> '$.paidDate', '') AS paid_date, nullif(toast ->> '$.businessDate', '') AS business_date
FROM typed
