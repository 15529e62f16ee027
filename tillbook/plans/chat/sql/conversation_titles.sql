-- uses: valid_messages
WITH questions AS (
    SELECT *, regexp_replace(content, '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$', '', 'g') AS text FROM valid_messages
    WHERE role = 'user'
), openings AS (
    SELECT conversation_id, first(left(text, 50) ORDER BY created_at, message_id) AS opening
    FROM questions WHERE text <> '' GROUP BY conversation_id
)
SELECT conversation_id,
       if(c.title IN ('', 'New Conversation'), coalesce(opening, 'New Conversation'), c.title) AS title,
       c.title IN ('', 'New Conversation') AND opening IS NOT NULL AS derived
FROM chat_conversations c LEFT JOIN openings USING (conversation_id)
