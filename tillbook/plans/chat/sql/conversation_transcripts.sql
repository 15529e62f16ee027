-- uses: valid_messages
SELECT message_id, conversation_id,
       row_number() OVER (PARTITION BY conversation_id ORDER BY created_at, message_id) AS turn_no,
       role, content, created_at
FROM valid_messages
