-- The clean form of every category label.
-- uses: category_uses, first_seen_menu_items
SELECT raw_category,
       trim(regexp_replace(regexp_replace(raw_category, '[🍔🍟🌅🍰🥤🍕🌮🍗][\s\pZ]*', '', 'g'), '[\s\pZ]+', ' ', 'g')) AS bare,
       CASE WHEN raw_category = '' THEN 'Unknown' WHEN bare = 'ENTREES' THEN 'Entrees'
            WHEN bare = 'Appitizers' THEN 'Appetizers' ELSE bare END AS category
FROM (SELECT raw_category FROM category_uses UNION SELECT raw_category FROM first_seen_menu_items UNION SELECT '')
