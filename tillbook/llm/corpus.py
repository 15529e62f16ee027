"""Shared helpers for reading, deduplicating, filtering and tokenizing documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_empty
from tillbook.sources.folders import stage

# Broadcast limit: 8 MB of bitmap words and their indexes, enough for 33 million dense ids.
_BROADCAST_WORDS = 1 << 19


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``content`` for each key.

    The keys are checked for duplicates first, so no content is shuffled if they are already unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.select(key).groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return rows
    structs_df = rows.select(
        key, F.col(content).alias("content"), F.struct("*").alias("row")
    )
    return (
        structs_df.groupBy(key)
        .agg(F.max_by("row", F.struct("content", F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def _bitmap_word_and_bit(doc_id: Column, folded: bool) -> tuple[Column, Column]:
    bit_index = (
        F.pmod(F.xxhash64(doc_id.cast("long")), 64 * _BROADCAST_WORDS)
        if folded
        else doc_id
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(bit_index, 64).cast("int")
    )
    return F.shiftright(bit_index.cast("long"), 6), bit_mask


def _split_by_id_bitmap(
    docs_df: DataFrame, ids_df: DataFrame, key: str, exact: bool
) -> tuple[DataFrame, DataFrame]:
    def build_bitmap(folded: bool) -> DataFrame:
        word_index, bit_mask = _bitmap_word_and_bit(F.col(key), folded)
        return stage(
            ids_df.groupBy(word_index.alias("word")).agg(
                F.bit_or(bit_mask).alias("bits")
            )
        )

    bitmap_df = build_bitmap(folded=False)
    can_broadcast = bitmap_df.count() <= _BROADCAST_WORDS
    if folded := not (can_broadcast or exact):
        bitmap_df = build_bitmap(folded)
    word_index, bit_mask = _bitmap_word_and_bit(docs_df[key], folded)
    in_bitmap = (word_index == bitmap_df["word"]) & (
        bit_mask.bitwiseAND(bitmap_df["bits"]) != 0
    )
    if can_broadcast or folded:
        bitmap_df = F.broadcast(bitmap_df)
    return docs_df.join(bitmap_df, in_bitmap, "semi"), docs_df.join(
        bitmap_df, in_bitmap, "anti"
    )


def split_by_ids(
    docs_df: DataFrame, ids_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs_df`` into (matched, unmatched) rows by whether their ``key`` is in ``ids_df``.

    The ids are packed into a bitmap of 64-bit words, which shrinks dense ids by up to 64x. Bitmaps up to 8 MB are
    broadcast regardless of the session's threshold, so no text is shuffled; larger ones use a regular join.
    """
    return _split_by_id_bitmap(docs_df, ids_df, key, exact=True)


def sieve_by_ids(
    docs_df: DataFrame, ids_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Prefilter ``docs_df`` into candidate rows to join with ``ids_df`` on ``key``, and definite non-matches.

    Text is never shuffled: an id list too large to broadcast is hashed into an 8 MB bitmap, allowing false positives.
    """
    return _split_by_id_bitmap(docs_df, ids_df, key, exact=False)


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast text to binary, treating null as empty. Tasks receive bytes so that invalid UTF-8 cannot fail them."""
    return null_to_empty(text).cast("binary")


def select_id_and_bytes(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` as binary."""
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        to_utf8_bytes("text").alias("text"),
    )


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)
