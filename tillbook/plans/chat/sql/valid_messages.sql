-- Well-formed messages from their conversation's owner, once each.
SELECT DISTINCT *
FROM chat_messages SEMI JOIN chat_conversations USING (conversation_id, account_id)
WHERE role IN ('user', 'ai') AND content <> ''
