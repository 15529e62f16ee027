"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the ``labels``
and ``benchmark`` tables. Every stage except the last preserves its input schema.
Null or empty text fails the quality rules. From the second stage on, rows with a null ID are dropped and the rest
are deduplicated by ID. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.jobs import assess_against_labels
from tillbook.llm.packing import pack_in_order
from tillbook.llm.substrings import remove_repeats
from tillbook.llm.tokens import Vocabulary
from tillbook.sources.folders import scratch, stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to the trusted documents."""
    return assess_against_labels(docs, sf_dir).filter("kept").select("document.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and update ``n_chars``. Drop documents that lose all their words."""
    n_removed = F.col("n_removed")
    deduped_df = (
        remove_repeats(docs)
        .filter((n_removed == 0) | (n_removed < F.col("n_words")))
        .select("document.*")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in order into 4096-token sequences. Return one row per chunk, with its token IDs and checksum."""
    return pack_in_order(docs, Vocabulary.load()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with scratch(spark) as materialize:
        for stage_fn in cleaning_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))
