WITH judged AS (
    SELECT m.*, c.updated_at,
           CASE WHEN coalesce(m.account_id, '') = '' THEN 'unauthorized'
                WHEN '' IN (coalesce(m.conversation_id, ''), coalesce(role, ''), coalesce(content, ''))
                    THEN 'missing_field'
                WHEN role NOT IN ('user', 'ai') THEN 'bad_role'
                WHEN c.updated_at IS NULL THEN 'not_found' ELSE 'accepted' END AS outcome
    FROM (SELECT DISTINCT * FROM chat_messages) m
    LEFT JOIN chat_conversations c ON c.conversation_id = m.conversation_id AND c.account_id = m.account_id
)
SELECT message_id, conversation_id, outcome,
       CASE WHEN outcome = 'accepted' THEN greatest(
           updated_at, max(created_at) FILTER (outcome = 'accepted' AND role = 'ai') OVER (PARTITION BY conversation_id)
       ) END AS conversation_updated_at
FROM judged
