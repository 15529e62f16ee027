-- uses: valid_messages
SELECT conversation_id, list(message_id ORDER BY age DESC) FILTER (age <= 5) AS message_ids,
       list(role ORDER BY age DESC) FILTER (age <= 5) AS roles,
       list(content ORDER BY age DESC) FILTER (age <= 5) AS contents,
       count(*) FILTER (age > 5) AS omitted_count
FROM (SELECT *, row_number() OVER (PARTITION BY conversation_id ORDER BY created_at DESC, message_id DESC) AS age
      FROM valid_messages)
GROUP BY conversation_id
