-- The SQL text stored with each message that has one.
-- uses: message_documents
SELECT message_id, account_id, created_at, doc ->> '$.sql' AS text
FROM message_documents
WHERE json_type(doc, '$.sql') = 'VARCHAR'
