-- The clean form of every name in the menu export and the export files. Whole words are replaced by
-- cutting the text into runs of word and other characters, as word boundaries here know only ASCII.
-- uses: first_seen_menu_items
WITH names AS (
    SELECT coalesce(item_data.name, '') AS raw_name FROM square_catalog UNION SELECT raw_name FROM first_seen_menu_items
), symbols AS (
    SELECT raw_name,
           regexp_replace(regexp_replace(raw_name, '[\s\pZ]*&[\s\pZ]*', ' and ', 'g'), '[\s\pZ]*-[\s\pZ]*', ' ', 'g')
               AS spaced,
           regexp_replace(spaced, '(^|[^\pL\pN_])dbl shot($|[^\pL\pN_])', '\1Double Shot\2', 'gi') AS text
    FROM names
), spelled AS (
    SELECT raw_name, array_to_string(
        [coalesce(MAP {'Griled': 'Grilled', 'Chiken': 'Chicken', 'Sandwhich': 'Sandwich', 'expresso': 'Espresso',
                       'coffe': 'Coffee', 'Coffe': 'Coffee', 'churos': 'Churros'}[run],
                  MAP {'dbl': 'Double', 'reg': 'Regular', 'lg': 'Large', 'sm': 'Small'}[lower(run)],
                  regexp_replace(run, '(\d)pcs$', '\1pc', 'i'))
         FOR run IN regexp_extract_all(text, '[\pL\pN_]+|[^\pL\pN_]+')], '') AS text
    FROM symbols
), cased AS (
    SELECT raw_name, coalesce(array_to_string(
        [CASE WHEN length(word) > 1 AND regexp_matches(word, '\p{Lu}') AND NOT regexp_matches(word, '\p{Ll}') THEN word
              WHEN place > 1 AND lower(word) IN ('and', 'of', 'the', 'a', 'an', 'in', 'on', 'at', 'to', 'for')
                  THEN lower(word)
              ELSE upper(word[1]) || lower(word[2:]) END
         FOR word, place IN regexp_extract_all(text, '[^\s\pZ]+')], ' '), '') AS titled,
        regexp_replace(titled, '^Fries( |$)', 'French Fries\1') AS name
    FROM spelled
)
SELECT raw_name,
       replace(if(name LIKE '%Coke%' AND name NOT LIKE '%Coca Cola%',
                  regexp_replace(replace(name, 'Coke', 'Coca Cola'), '^Large (.*)', '\1 Large'), name),
               'Hashbrowns', 'Hash Browns') AS clean_name
FROM cased
