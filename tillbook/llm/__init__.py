"""Text corpus preprocessing for language-model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Other columns are never read, so their names cannot collide. Functions that return documents pass them through.
- Operators that score each document independently (toxicity, language, quality) return one row per input row,
  including duplicate rows and null ids.
- Operators that compare documents use the id as the key. They drop rows with a null id and deduplicate by id,
  keeping the row whose text sorts last.
- An empty DataFrame produces an empty result with the usual schema.
"""
