-- uses: name_cleanings
SELECT * FROM name_cleanings WHERE raw_name IN (SELECT item_data.name FROM square_catalog)
