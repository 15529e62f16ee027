-- Every posted message once, with its metadata as JSON, null where it can't be read.
SELECT *, CASE WHEN json_valid(metadata) THEN metadata::JSON END AS doc FROM (SELECT DISTINCT * FROM chat_messages)
