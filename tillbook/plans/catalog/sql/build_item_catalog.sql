-- uses: described_items, sold_item_mentions
SELECT * FROM described_items SEMI JOIN sold_item_mentions USING (source_name, item_id)
