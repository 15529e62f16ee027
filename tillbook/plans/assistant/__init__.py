"""Read-only SQL over the analytics relations, and an assistant that translates questions into SQL."""

from tillbook.plans.assistant.answers import answer_owner_questions, answer_question
from tillbook.plans.assistant.gate import gated_sql_query
from tillbook.plans.assistant.promotion import promote_metadata_fields
from tillbook.plans.assistant.sql_log import (
    replay_logged_sql,
    sql_field_usage,
    sql_gate_audit,
    sql_relation_usage,
)

__all__ = [
    "answer_owner_questions",
    "answer_question",
    "gated_sql_query",
    "promote_metadata_fields",
    "replay_logged_sql",
    "sql_field_usage",
    "sql_gate_audit",
    "sql_relation_usage",
]
