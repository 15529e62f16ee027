"""Convert chat logs to training text, deduplicating cumulative snapshots.

A service that logs the full history with every request stores a progressively longer snapshot of the conversation
per exchange. Rolling hashes over turn prefixes identify conversations that are a prefix of another, and an anti join
drops them. Only built-in Spark expressions are used, and no step needs an entire conversation in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_empty, null_to_zero
from tillbook.operators.ranking import with_row_number, with_exclusive_cumsum
from tillbook.sources.folders import Stage, scratch, stage

TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
_NULL_TURN_SENTINEL = 2**63 - 1
_TURN_KEY = ["conv_id", "turn", "digest"]
_PART_KEY = ["conv_id", "part"]


def _normalize_turns(logs_df: DataFrame) -> DataFrame:
    turns_df = logs_df.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.ifnull(F.col("turn").cast("long"), F.lit(_NULL_TURN_SENTINEL)).alias("turn"),
        F.ifnull("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        null_to_empty("text").alias("text"),
    )
    return turns_df.withColumn(
        "digest", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text")))
    )


def _assign_parts(
    turns_df: DataFrame, part_turns: int, materialize: Stage
) -> DataFrame:
    """Assign each turn a ``part`` index. Row numbers are computed only for conversations that may need several."""
    long_convs_df = materialize(
        turns_df.groupBy("conv_id").count().filter(F.col("count") > part_turns)
    )
    keys_df = (
        turns_df.join(long_convs_df, "conv_id", "semi").select(_TURN_KEY).distinct()
    )
    overflow_df = with_row_number(
        keys_df, ["turn", "digest"], "position", within="conv_id"
    ).filter(F.col("position") > part_turns)
    parts_df = stage(
        overflow_df.select(
            *_TURN_KEY, F.floor((F.col("position") - 1) / part_turns).alias("part")
        )
    )
    return turns_df.join(parts_df, _TURN_KEY, "left").withColumn(
        "part", null_to_zero("part")
    )


def _collect_sorted_turns(*fields: str) -> Column:
    """Collect a part's distinct turns into a sorted array. Duplicate rows are merged before the shuffle."""
    return F.sort_array(F.collect_set(F.struct("turn", "digest", *fields)))


def _prefix_hashes(turns_df: DataFrame, materialize: Stage) -> DataFrame:
    """For each part, compute the conversation's prefix hashes ``before`` each turn and ``through`` the last turn.

    A prefix hash is the sum of one 96-bit hash per (position, message), so it can be computed as a cumulative sum:
    first within each part, then across parts.
    """

    def hash_turn(digest: Column, index: Column) -> Column:
        return F.xxhash64("part", index, digest).cast(
            "decimal(19,0)"
        ) * 2**32 + F.hash("part", index, digest)

    def append_prefix_sum(acc: Column, turn_hash: Column) -> Column:
        return F.array_append(acc, F.element_at(acc, -1) + turn_hash)

    prefix_sums = F.aggregate(
        F.transform("digests", hash_turn),
        F.array(F.lit(0).cast("decimal(38,0)")),
        append_prefix_sum,
    )
    digests_df = turns_df.groupBy(_PART_KEY).agg(
        _collect_sorted_turns()["digest"].alias("digests")
    )
    parts_df = materialize(digests_df.select(*_PART_KEY, prefix_sums.alias("sums")))
    totals_df = parts_df.select(*_PART_KEY, F.element_at("sums", -1).alias("total"))
    offsets_df = parts_df.join(
        with_exclusive_cumsum(totals_df, ["part"], "total", "shift", within="conv_id"),
        _PART_KEY,
    )
    hashes_before = F.transform(
        F.slice("sums", 1, F.size("sums") - 1),
        lambda local_sum: F.col("shift") + local_sum,
    )
    return materialize(
        offsets_df.select(
            *_PART_KEY,
            hashes_before.alias("before"),
            (F.col("shift") + F.col("total")).alias("through")
        )
    )


def _drop_prefix_conversations(hashes_df: DataFrame, materialize: Stage) -> DataFrame:
    """Return the part keys and ``n_copies`` of distinct conversations that are not a prefix of a longer one."""
    conv_hashes_df = hashes_df.groupBy("conv_id").agg(
        F.max_by("through", "part").alias("hash")
    )
    deduped_df = conv_hashes_df.groupBy("hash").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    prefixes_df = hashes_df.select(F.explode("before").alias("hash")).distinct()
    maximal_df = materialize(
        materialize(deduped_df).join(prefixes_df, "hash", "anti").drop("hash")
    )
    return hashes_df.select(_PART_KEY).join(maximal_df, "conv_id")


def collapse_snapshots(logs_df: DataFrame, part_turns: int = 256) -> DataFrame:
    """Drop conversations that are a prefix of a longer one and deduplicate the rest, keeping the smallest id.

    ``logs_df`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turn numbers are used only for ordering: gaps are
    ignored, nulls sort last, and distinct messages with the same number are all kept, ordered by hash. Duplicate rows
    count once and rows with a null ``conv_id`` are dropped. A null role becomes 'unknown' and null text becomes ''.
    Other columns are ignored, and empty input produces an empty result.

    Returns ``conv_id``, ``part`` (zero-based), ``n_copies`` (how many times that exact conversation was logged) and
    ``messages``, an array of ``role`` and ``text`` structs. Conversations with more than ``part_turns`` turns are
    split into multiple parts to bound the row size.
    """
    if part_turns < 1:
        raise ValueError("A part needs at least one turn.")
    with scratch(logs_df.sparkSession) as materialize:
        turns_df = _assign_parts(_normalize_turns(logs_df), part_turns, materialize)
        deduped_parts_df = stage(
            _drop_prefix_conversations(
                _prefix_hashes(turns_df, materialize), materialize
            )
        )
    messages = F.transform(
        _collect_sorted_turns("role", "text"),
        lambda turn: turn.dropFields("turn", "digest"),
    )
    messages_df = turns_df.groupBy(_PART_KEY).agg(messages.alias("messages"))
    return messages_df.join(deduped_parts_df, _PART_KEY).select(
        *_PART_KEY, "n_copies", "messages"
    )


def render_chats(chats_df: DataFrame, turn_format: str = TURN_FORMAT) -> DataFrame:
    """Render the output of ``collapse_snapshots`` as text, formatting each turn's role and text with ``turn_format``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``n_copies`` and ``rendered``.
    """
    turns = F.transform(
        "messages",
        lambda message: F.format_string(turn_format, message["role"], message["text"]),
    )
    n_turns = F.size("messages").cast("long").alias("n_turns")
    return chats_df.select(
        *_PART_KEY, n_turns, "n_copies", F.concat_ws("", turns).alias("rendered")
    )
