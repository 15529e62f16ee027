-- uses: raw_documents
WITH square AS (SELECT * FROM raw_documents WHERE source_name = 'square' AND doc IS NOT NULL)
SELECT o.source_entity_id AS source_order_id, p.source_entity_id AS payment_id,
       min(greatest(o.landed_at, p.landed_at)) AS matched_at, count(*) AS meetings
FROM square o JOIN square p ON (p.doc ->> '$.order_id') = o.source_entity_id
WHERE o.entity_type = 'order' AND p.entity_type = 'payment'
  AND abs(epoch_us(o.landed_at) - epoch_us(p.landed_at)) <= 86400000000
GROUP BY 1, 2
