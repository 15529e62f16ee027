-- uses: logged_statements
WITH read AS (
    SELECT message_id, upper(regexp_replace(text, '^[\s\pZ]+', '')) AS shouted,
           regexp_extract_all(shouted, '[A-Z0-9_]+') AS words,
           [word FOR word IN ['DELETE', 'DROP', 'INSERT', 'UPDATE', 'ALTER', 'CREATE', 'TRUNCATE', 'GRANT', 'REVOKE']
            IF list_contains(words, word)][1] AS forbidden
    FROM logged_statements
)
SELECT message_id,
       CASE WHEN NOT (starts_with(shouted, 'SELECT') OR starts_with(shouted, 'WITH')) THEN 'not_select'
            WHEN starts_with(shouted, 'WITH') AND NOT list_contains(words, 'SELECT') THEN 'cte_without_select'
            WHEN forbidden IS NOT NULL THEN 'forbidden_keyword'
            WHEN regexp_matches(shouted, '\b(FROM|JOIN)[\s\pZ]+["`]?(LOCATIONS|(AI_)?ORDER(S|_ITEMS))\b') THEN 'allowed'
            ELSE 'no_allowed_table' END AS verdict,
       CASE WHEN verdict = 'forbidden_keyword' THEN forbidden END AS keyword
FROM read
