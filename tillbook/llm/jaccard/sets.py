"""Deduplicate shingle sets, prune those that cannot match, and build a prefix index of the rest."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillbook.functions.basics import null_to_zero
from tillbook.llm.corpus import split_by_ids
from tillbook.llm.hashing import rolling_reduce, word_hashes
from tillbook.llm.tasks import map_rows, unnest
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import repartition_if_small
from tillbook.sources.folders import Stage

# The prefilter's sampling rate, as a multiple of the fraction of shingles that must be unshared to prune a set.
_PREFILTER_MARGIN = 1.5


@dataclass(frozen=True)
class Similarity:
    """Two sets of ``shingle_words``-word shingles match if their Jaccard similarity is at least ``percent`` / 100."""

    percent: int = 80
    shingle_words: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.shingle_words > 0):
            raise ValueError(
                "The percentage must be 1 to 100, and a shingle needs a word."
            )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text shorter than one shingle becomes a single shingle."""
        words = word_hashes(text.lower().split())
        hashes = np.sort(
            rolling_reduce(words, min(self.shingle_words, len(words))).view(np.int64)
        )
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def links(self, overlap, size, other_size):
        """Check whether ``overlap`` shared shingles meet the Jaccard threshold. Accepts scalars, arrays or Columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def spare(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return F.floor(size * (100 - self.percent) / 100)


def _fingerprint(similarity: Similarity, doc_id: int, text: bytes) -> Iterator[tuple]:
    shingles = similarity.shingles(text)
    yield doc_id, len(shingles), xxh3_128_digest(shingles)


def assign_set_ids(texts: DataFrame, similarity: Similarity, step: Stage) -> DataFrame:
    """Return each document's ``n_shingles`` and ``set_id`` (smallest id with the same set, or its own id if empty)."""
    schema = "doc_id long, n_shingles long, fingerprint binary"
    fingerprints = step(
        map_rows(repartition_if_small(texts), partial(_fingerprint, similarity), schema)
    )
    canonical_ids = (
        fingerprints.filter(F.col("n_shingles") > 0)
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    set_id = F.ifnull("first", "doc_id").alias("set_id")
    return step(
        join_aggregate(fingerprints, canonical_ids, ["fingerprint"], "left").select(
            "doc_id", "n_shingles", set_id
        )
    )


def _sample_shingles(
    similarity: Similarity, doc_id: int, text: bytes
) -> Iterator[tuple]:
    shingles = similarity.shingles(text)
    is_sampled = (
        shingles & 1023 < 1024 * _PREFILTER_MARGIN * (100 - similarity.percent) / 100
    )
    yield doc_id, xxh3_64_intdigest(shingles) >> 1, shingles[is_sampled]


def find_candidate_sets(
    texts: DataFrame, membership: DataFrame, similarity: Similarity, step: Stage
) -> DataFrame:
    """Return ``shingles`` per ``set_id``, pruning sets proven to have too many unshared shingles to match another.

    The prefilter counts only shingles in a fixed hash range, across all documents. This prunes most of a corpus at a
    fraction of the shuffle cost; the remaining sets are returned in full. Shingles are recomputed on each pass because
    storing them would take more space than the texts.
    """
    schema = "doc_id long, set_hash long, shingle array<long>"
    docs_by_shingle = unnest(
        map_rows(
            repartition_if_small(texts), partial(_sample_shingles, similarity), schema
        )
    ).groupBy("shingle")
    shingle_stats = docs_by_shingle.agg(
        F.min("doc_id").alias("set_id"),
        (F.min("set_hash") == F.max("set_hash")).alias("unshared"),
    )
    unshared_counts = step(shingle_stats.filter("unshared").groupBy("set_id").count())
    distinct_sets = membership.filter(F.col("doc_id") == F.col("set_id")).join(
        unshared_counts, "set_id", "left"
    )
    size = F.col("n_shingles")
    candidate_docs, _ = split_by_ids(
        texts,
        distinct_sets.filter(
            (size > 0) & (null_to_zero("count") <= similarity.spare(size))
        ),
    )
    schema = "set_id long, shingles array<long>"
    return step(
        map_rows(
            candidate_docs,
            lambda doc_id, text: [(doc_id, similarity.shingles(text))],
            schema,
        )
    )


def build_prefix_index(
    sets: DataFrame, similarity: Similarity, step: Stage
) -> DataFrame:
    """Build an inverted index of set prefixes: ``shingle``, ``set_id``, ``size``, ``position`` and ``rarity``.

    Shingles are ordered rarest first, and the first one shared by two matching sets is in both prefixes. Shingles
    unique to one set occupy positions but are not indexed. ``rarity`` is lowest for a group's most representative set.
    """
    size = F.col("size")
    sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
    exploded_shingles = sets_with_size.select(
        "set_id", size, F.explode("shingles").alias("shingle")
    )
    shared_shingles = exploded_shingles.join(
        step(exploded_shingles.groupBy("shingle").count().filter(F.col("count") > 1)),
        "shingle",
    )
    sorted_sets = shared_shingles.groupBy("set_id", "size").agg(
        F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
            "shared"
        ),
        (size - F.count("*")).alias("unshared"),
        (1 + F.sum(1 / F.col("count") - 1) / size).alias("rarity"),
    )
    prefix_length = F.greatest(
        similarity.spare(size) + 1 - F.col("unshared"), F.lit(0)
    ).cast("int")
    entries = sorted_sets.select(
        "*", F.posexplode(F.slice("shared", 1, prefix_length)).alias("place", "shingle")
    )
    position = (F.col("unshared") + F.col("place")).alias("position")
    return step(entries.select("shingle", "set_id", size, position, "rarity"))
