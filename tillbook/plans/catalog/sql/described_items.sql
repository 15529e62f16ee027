-- Every item id that its channel describes, with its cleaned name and category.
-- uses: first_seen_menu_items, square_variations, name_cleanings, category_cleanings
SELECT source_name, item_id, item_name, category
FROM (SELECT source_name, item_id, clean_name AS item_name, raw_category
      FROM first_seen_menu_items JOIN name_cleanings USING (raw_name)
      UNION ALL
      SELECT 'square', variation_id, item_name, raw_category FROM square_variations)
JOIN category_cleanings USING (raw_category)
