"""Batch jobs that run each operator on its full input table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    chats,
    decontamination,
    jaccard,
    language,
    packing,
    quality,
    shards,
    substrings,
    toxicity,
    warc,
)
from tillbook.llm.corpus import read_corpus_table, split_by_ids, split_words
from tillbook.llm.tokens import Vocabulary
from tillbook.sources.folders import create_run_folder

TOXICITY_THRESHOLD = 0.7


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a document belongs to ``fold``, using a CRC32 of its id so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the ``held_out`` third from classifier training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)

    def get_training_examples(label: int) -> DataFrame:
        texts, _ = split_by_ids(docs, train_labels.filter(F.col("toxic") == label))
        return texts.select("text", F.lit(label).alias("toxic"))

    model = toxicity.fit_toxicity(
        get_training_examples(0).union(get_training_examples(1))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, excluding the ``held_out`` fifth from profile training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = language.identify_languages(
        docs, language.fit_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed binary shards, then read back and list every segment with a checksum."""
    output_dir = output_dir or create_run_folder(spark)
    shards.write_shards(
        read_corpus_table(spark, data_dir, "documents"), output_dir, Vocabulary.load()
    )
    return (
        shards.read_segments(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents in order into 4096-token sequences, and list every segment with a checksum of its token ids."""
    segments = packing.pack_in_order(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations that are not a prefix of a longer conversation."""
    return chats.render_chats(
        chats.collapse_snapshots(read_corpus_table(spark, data_dir, "conversations"))
    )


def assess_against_labels(docs: DataFrame, data_dir: str) -> DataFrame:
    """Assess document quality, using those labelled ``quality`` = 1 in ``data_dir`` as the reference corpus."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    reference_docs, _ = split_by_ids(docs, labels.filter(F.col("quality") == 1))
    return quality.assess_quality(
        docs, quality.fit_likelihood_ratio(docs, reference_docs)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics, likelihood-ratio score and quality filter result."""
    return assess_against_labels(
        read_corpus_table(spark, data_dir, "documents"), data_dir
    ).drop("document")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, and return word counts and a digest of the remaining text."""
    digest = F.sha2(F.concat_ws(" ", split_words("document.text")), 256).alias(
        "kept_sha256"
    )
    deduplicated_docs = substrings.remove_repeats(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_docs.select("doc_id", "n_words", "n_removed", digest)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read every URL back through the index, and return the record metadata."""
    pages = read_corpus_table(spark, data_dir, "pages")
    output_dir = output_dir or create_run_folder(spark)
    warc.write_archive(pages, output_dir)
    records = warc.read_pages(
        warc.find_captures(pages.select(warc.page_url()), output_dir), output_dir
    )
    payload_size = F.length("payload").cast("long").alias("payload_bytes")
    return records.select(
        "page_id", payload_size, "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components using an 80% Jaccard threshold on five-word shingles."""
    return jaccard.similar_groups(read_corpus_table(spark, data_dir, "documents"))


JOBS = {
    job.__name__: job
    for job in (
        toxicity_scores,
        document_languages,
        token_shards,
        packed_sequences,
        benchmark_contamination,
        maximal_chats,
        document_quality,
        repeated_passages,
        archived_pages,
        near_duplicate_groups,
    )
}
