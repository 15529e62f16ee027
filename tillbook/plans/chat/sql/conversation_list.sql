-- uses: valid_messages
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY last_activity DESC, conversation_id) AS list_position
FROM (SELECT conversation_id, c.account_id, title, count(message_id) AS message_count,
             greatest(c.updated_at, max(m.created_at)) AS last_activity
      FROM chat_conversations c LEFT JOIN valid_messages m USING (conversation_id)
      GROUP BY conversation_id, c.account_id, title, c.updated_at)
