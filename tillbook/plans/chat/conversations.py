"""Queries for the chat UI and the assistant. Data may be heavily skewed by conversation or account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero, strip
from tillbook.operators.merging import earliest_per_key
from tillbook.operators.ranking import with_row_number, top_per_group
from tillbook.plans.chat.intake import MESSAGE_ORDER, read_valid_messages
from tillbook.sources.warehouse import read_table

DEFAULT_TITLE = "New Conversation"
MAX_TITLE_LENGTH = 50
MAX_CONTEXT_MESSAGES = 5


def conversation_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation with its message count, ranked within its account by most recent activity."""
    activity = (
        read_valid_messages(spark, data_dir)
        .groupBy("conversation_id")
        .agg(*alias_columns(messages=F.count("*"), last_posted=F.max("created_at")))
    )
    conversations = (
        read_table(spark, data_dir, "chat_conversations")
        .join(activity, "conversation_id", "left")
        .select(
            "conversation_id",
            "account_id",
            "title",
            *alias_columns(
                message_count=null_to_zero("messages"),
                last_activity=F.greatest("updated_at", "last_posted"),
            ),
        )
    )
    newest_first = [F.desc("last_activity"), "conversation_id"]
    return with_row_number(
        conversations, newest_first, "list_position", within="account_id"
    )


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid messages, numbered chronologically within each conversation."""
    messages = read_valid_messages(spark, data_dir, "role", "content")
    turns = with_row_number(
        messages, MESSAGE_ORDER, "turn_no", within="conversation_id"
    )
    return turns.select(
        "message_id", "conversation_id", "turn_no", "role", "content", "created_at"
    )


def conversation_context(
    spark: SparkSession, data_dir: str, max_messages: int = MAX_CONTEXT_MESSAGES
) -> DataFrame:
    """Return each conversation's last ``max_messages`` messages, oldest first, and the count of omitted messages."""
    newest_first = [F.desc(name) for name in MESSAGE_ORDER]
    messages = read_valid_messages(spark, data_dir, "role", "content")
    recent = (
        top_per_group(messages, ["conversation_id"], newest_first, max_messages, "age")
        .groupBy("conversation_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct(*MESSAGE_ORDER, "role", "content"))
            ).alias("recent")
        )
    )
    return recent.join(
        read_valid_messages(spark, data_dir).groupBy("conversation_id").count(),
        "conversation_id",
    ).select(
        "conversation_id",
        *alias_columns(
            message_ids=F.col("recent.message_id"),
            roles=F.col("recent.role"),
            contents=F.col("recent.content"),
            omitted_count=F.col("count") - F.size("recent"),
        ),
    )


def conversation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's title, falling back to a prefix of its first non-blank user message if untitled."""
    user_messages = (
        read_valid_messages(spark, data_dir, "role", "content")
        .filter(F.col("role") == "user")
        .select(
            "conversation_id",
            *MESSAGE_ORDER,
            F.substring(strip("content"), 1, MAX_TITLE_LENGTH).alias("opening"),
        )
        .filter(F.col("opening") != "")
    )
    first_messages = earliest_per_key(user_messages, ["conversation_id"], MESSAGE_ORDER)
    is_untitled = F.col("title").isin("", DEFAULT_TITLE)
    return (
        read_table(spark, data_dir, "chat_conversations")
        .join(first_messages, "conversation_id", "left")
        .select(
            "conversation_id",
            *alias_columns(
                title=F.when(
                    is_untitled, F.ifnull("opening", F.lit(DEFAULT_TITLE))
                ).otherwise(F.col("title")),
                derived=is_untitled & F.col("opening").isNotNull(),
            ),
        )
    )
