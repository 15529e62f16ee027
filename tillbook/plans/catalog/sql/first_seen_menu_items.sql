-- uses: sold_item_mentions
SELECT source_name, item_id, raw_name, raw_category, count(*) OVER item AS occurrences
FROM sold_item_mentions
WHERE source_name <> 'square'
WINDOW item AS (PARTITION BY source_name, item_id)
QUALIFY row_number() OVER (item ORDER BY arrived_at, file_id, position) = 1
