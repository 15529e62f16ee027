-- uses: raw_documents
WITH documents AS (
    SELECT *, if(json_type(doc, '$.total_money.amount') IN ('BIGINT', 'UBIGINT'),
            (doc ->> '$.total_money.amount')::BIGINT, 0) AS amount
    FROM raw_documents WHERE source_name = 'square' AND is_latest AND doc IS NOT NULL
), orders AS (
    SELECT source_entity_id AS source_order_id, amount AS order_total FROM documents WHERE entity_type = 'order'
), payments AS (
    SELECT doc ->> '$.order_id' AS source_order_id, count(*) AS payments, sum(amount) AS paid
    FROM documents
    WHERE entity_type = 'payment' AND (doc ->> '$.status') = 'COMPLETED'
      AND json_type(doc, '$.order_id') = 'VARCHAR' AND source_order_id <> ''
    GROUP BY 1
)
SELECT source_order_id, order_total, coalesce(payments, 0) AS payment_count, coalesce(paid, 0)::BIGINT AS paid_total,
       CASE WHEN order_total IS NULL THEN 'no_order' WHEN paid IS NULL THEN 'no_payment'
            WHEN paid < order_total THEN 'underpaid'
            WHEN paid > order_total THEN 'overpaid' ELSE 'matched' END AS outcome
FROM orders FULL JOIN payments USING (source_order_id)
