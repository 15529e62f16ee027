"""Index-level skipping: generate candidate pairs of clusters that may contain matching sets.

Each shingle's posting list is split into blocks by set size, each sorted by the shingle's position in the set. The
overlap of two sets is bounded by their suffix lengths from the first shared shingle. The first entry that fails this
positional filter therefore prunes the rest of its block.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.jaccard.sets import Similarity
from tillbook.llm.tasks import map_partitions
from tillbook.sources.folders import Stage

_SEGMENT_ENTRIES = 4096
_PAIR_BATCH_SIZE = 200_000
Posting = tuple[int, int, int]


def scan_posting_list(
    similarity: Similarity, probes: Iterable[Posting], indexed: Iterable[Posting]
) -> Iterator[tuple[int, int]]:
    """Yield candidate cluster pairs by probing sets of equal or smaller size. Postings are (size, position, family)."""
    blocks = defaultdict(list)
    for size, position, cluster_id in sorted(indexed):
        blocks[size].append((position, cluster_id))
    block_sizes = list(blocks)
    for size, position, cluster_id in probes:
        for block_size in block_sizes[
            bisect_left(block_sizes, size * similarity.percent / 100) :
        ]:
            if block_size > size or not similarity.links(
                size - position, size, block_size
            ):
                break
            for other_position, other_cluster_id in blocks[block_size]:
                if not similarity.links(block_size - other_position, size, block_size):
                    break
                if other_cluster_id != cluster_id:
                    yield min(cluster_id, other_cluster_id), max(
                        cluster_id, other_cluster_id
                    )


def _scan_posting_lists(
    similarity: Similarity, lists: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Iterator[tuple]:
    """Yield candidate pairs, deduplicating each batch map-side because a pair can occur in many posting lists."""
    pairs = set()
    for segment_pair in lists:
        for pair in scan_posting_list(
            similarity, *(segment.reshape(-1, 3).tolist() for segment in segment_pair)
        ):
            pairs.add(pair)
            if len(pairs) == _PAIR_BATCH_SIZE:
                yield from pairs
                pairs = set()
    yield from pairs


def _split_posting_lists(entries: DataFrame, length: str, name: str) -> DataFrame:
    """Split each posting list into segments of bounded size, one per row."""
    segment = F.pmod(
        F.xxhash64("family", "size"), F.ceil(F.col(length) / _SEGMENT_ENTRIES)
    )
    flat_postings = F.flatten(F.collect_list(F.array("size", "position", "family")))
    return entries.groupBy("shingle", segment.alias(f"{name}_segment")).agg(
        flat_postings.alias(name)
    )


def find_candidate_cluster_pairs(
    entries: DataFrame, members: DataFrame, similarity: Similarity, step: Stage
) -> DataFrame:
    """Return distinct candidate pairs (``family`` < ``other``), including every cluster pair with matching members.

    A posting list needs only the earliest entry per cluster and set size, so large clusters add few entries. Lists
    that are still long are split into segments, and the segment pairs are scanned across tasks.
    """
    grouped_entries = entries.join(
        members.select("set_id", "family"), "set_id"
    ).groupBy("shingle", "family", "size")
    entries = step(grouped_entries.agg(F.min("position").alias("position")))
    size = F.col("size")
    is_indexed = similarity.links(size - F.col("position"), size, size)
    posting_stats = entries.groupBy("shingle").agg(
        F.count("*").alias("n_probes"),
        F.count_if(is_indexed).alias("n_indexed"),
        (F.min("family") < F.max("family")).alias("mixed"),
    )
    entries = step(
        entries.join(
            step(posting_stats.filter(F.col("mixed") & (F.col("n_indexed") > 0))),
            "shingle",
        )
    )
    probes = _split_posting_lists(entries, "n_probes", "probes")
    indexed = _split_posting_lists(entries.filter(is_indexed), "n_indexed", "indexed")
    segment_pairs = probes.join(indexed, "shingle").repartition(
        "shingle", "probes_segment", "indexed_segment"
    )
    scan_partition = partial(_scan_posting_lists, similarity)
    return step(
        map_partitions(
            segment_pairs.select("probes", "indexed"),
            scan_partition,
            "family long, other long",
        ).distinct()
    )
