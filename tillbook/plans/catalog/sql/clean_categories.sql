-- uses: category_uses, category_cleanings
SELECT source_name, raw_category, category, count(*) AS uses
FROM category_uses JOIN category_cleanings USING (raw_category)
GROUP BY ALL
