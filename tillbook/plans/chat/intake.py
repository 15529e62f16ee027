"""Validate and ingest chat messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import any_null, first_matching_label, present
from tillbook.model import TABLE_SCHEMAS
from tillbook.sources.folders import stage
from tillbook.sources.warehouse import Warehouse, read_table

ROLES = ("user", "ai")
MESSAGE_ORDER = ["created_at", "message_id"]
_OWNERSHIP_KEY = ["conversation_id", "account_id"]


def _rejection_reason() -> Column:
    return first_matching_label(
        {
            "unauthorized": present("account_id").isNull(),
            "missing_field": any_null(
                *map(present, ("conversation_id", "role", "content"))
            ),
            "bad_role": ~F.col("role").isin(*ROLES),
        }
    )


def read_valid_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read well-formed messages posted by the conversation's owner, deduplicating retries.

    Selects only ids, timestamps and the given columns to avoid shuffling message content unnecessarily.
    """
    conversations = read_table(spark, data_dir, "chat_conversations")
    messages = read_table(spark, data_dir, "chat_messages").filter(
        _rejection_reason().isNull()
    )
    return (
        messages.select(*_OWNERSHIP_KEY, *MESSAGE_ORDER, *columns)
        .distinct()
        .join(conversations, _OWNERSHIP_KEY, "left_semi")
    )


def validate_messages(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Deduplicate messages and add an ``outcome`` column containing 'accepted' or the rejection reason."""
    owners = conversations.select(*_OWNERSHIP_KEY, F.lit("accepted").alias("owned"))
    outcome = F.coalesce(_rejection_reason(), "owned", F.lit("not_found"))
    return (
        messages.distinct()
        .join(owners, _OWNERSHIP_KEY, "left")
        .select(*messages.columns, outcome.alias("outcome"))
    )


def touch_conversations(conversations: DataFrame, messages: DataFrame) -> DataFrame:
    """Set each conversation's ``updated_at`` to the time of its latest AI reply in ``messages``, if that is later."""
    replies = messages.filter(F.col("role") == "ai")
    last_replies = replies.groupBy("conversation_id").agg(
        F.max("created_at").alias("replied_at")
    )
    joined = conversations.join(last_replies, "conversation_id", "left")
    return joined.withColumn(
        "updated_at", F.greatest("updated_at", "replied_at")
    ).select(*conversations.columns)


def chat_message_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route messages to ``accepted_messages`` or ``refused_messages`` and update their conversations.

    The load is idempotent: a reposted message replaces its existing row in either table.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    conversations = warehouse.read("chat_conversations")
    validated = stage(validate_messages(warehouse.read("chat_messages"), conversations))
    is_accepted = F.col("outcome") == "accepted"

    def upsert_messages(table_name: str, condition: Column) -> DataFrame:
        unchanged = warehouse.read_or_empty(table_name).join(
            validated, "message_id", "left_anti"
        )
        return unchanged.unionByName(
            validated.filter(condition).select(*TABLE_SCHEMAS[table_name])
        )

    written_tables = warehouse.replace_all(
        {
            "accepted_messages": upsert_messages("accepted_messages", is_accepted),
            "refused_messages": upsert_messages("refused_messages", ~is_accepted),
            "chat_conversations": touch_conversations(
                conversations, validated.filter(is_accepted)
            ),
        }
    )
    activity = written_tables["chat_conversations"].select(
        "conversation_id", "updated_at"
    )
    updated_at = F.when(is_accepted, F.col("updated_at")).alias(
        "conversation_updated_at"
    )
    return validated.join(activity, "conversation_id", "left").select(
        "message_id", "conversation_id", "outcome", updated_at
    )
