"""Answer-level skipping: sets clustered around a highly similar pivot share its index entries and computed overlaps.

Each member of a cluster (``family``) is stored as a delta: the shingles ``added`` to and ``dropped`` from the pivot.
Its overlap with any other set is the pivot's overlap, adjusted for that delta.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import make_struct
from tillbook.llm.corpus import split_by_ids
from tillbook.llm.jaccard.sets import Similarity
from tillbook.llm.tasks import map_rows
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import with_columns_evaluated_once, union_all
from tillbook.sources.folders import Stage

_CROWDED_LIST = 32
_MIN_PROGRESS_RATIO = 0.1
# A chunk's weight is its total delta size plus a per-member overhead, which bounds the pairs between two chunks.
_PACK_WEIGHT, _MEMBER_WEIGHT = 1 << 16, 128
_SHINGLE_BATCH_SIZE = 2048


def _with_shingles(
    rows: DataFrame, sets: DataFrame, key: str, name: str, ids: DataFrame
) -> DataFrame:
    """Join shingle sets on ``key`` as column ``name``. Only sets whose key appears in ``ids`` are shuffled."""
    referenced_sets, _ = split_by_ids(sets.toDF(key, name), ids, key)
    return rows.join(referenced_sets, key)


def _assign_pivots(
    entries: DataFrame,
    sets: DataFrame,
    threshold: Similarity,
    sort_key: Column,
    step: Stage,
) -> DataFrame:
    """Pick each set's pivot by lowest ``sort_key`` across its posting lists; keep pairs that meet ``threshold``."""
    candidate_pivots = entries.groupBy("shingle").agg(
        F.min(make_struct(order=sort_key, family=F.col("set_id"))).alias("offer")
    )
    best_pivot = F.min("offer")["family"].alias("family")
    assignments = step(
        join_aggregate(entries, candidate_pivots, ["shingle"])
        .groupBy("set_id")
        .agg(best_pivot)
    )
    pairs = _with_shingles(
        _with_shingles(assignments, sets, "set_id", "shingles", assignments),
        sets,
        "family",
        "pivot",
        assignments,
    )
    pairs = with_columns_evaluated_once(
        pairs,
        added=F.array_except("shingles", "pivot"),
        dropped=F.array_except("pivot", "shingles"),
    )
    pairs_with_sizes = pairs.withColumns(
        {"size": F.size("shingles").cast("long"), "pivot_size": F.size("pivot")}
    )
    return pairs_with_sizes.filter(_is_near_pivot(threshold)).drop("shingles", "pivot")


def _is_near_pivot(similarity: Similarity) -> Column:
    return similarity.links(
        F.col("size") - F.size("added"), F.col("size"), F.col("pivot_size")
    )


def _assign_pivots_iteratively(
    entries: DataFrame, sets: DataFrame, similarity: Similarity, step: Stage
) -> DataFrame:
    """Assign pivots in passes, starting with the most representative sets. While posting lists hold many unassigned
    sets, retry with random pivots, which tend to come from the largest group. Once progress stalls, the remaining sets
    are similar but below the threshold, so relax it to allow about twice the Jaccard distance to a pivot.
    """
    relaxed_threshold = replace(
        similarity, percent=max(2 * similarity.percent - 100, 1)
    )
    assignments = []
    pending = entries
    previous_count = float("inf")
    thresholds = [similarity, relaxed_threshold]
    while thresholds and previous_count:
        sort_key = (
            F.xxhash64(F.lit(len(assignments)), "set_id")
            if assignments
            else F.col("rarity")
        )
        assignments.append(
            step(_assign_pivots(pending, sets, thresholds[0], sort_key, step))
        )
        unassigned = pending.join(assignments[-1], "set_id", "anti")
        frequent_shingles = (
            unassigned.groupBy("shingle").count().filter(F.col("count") > _CROWDED_LIST)
        )
        pending = step(
            join_aggregate(unassigned, frequent_shingles, ["shingle"], "semi")
        )
        if (pending_count := pending.count()) > (
            1 - _MIN_PROGRESS_RATIO
        ) * previous_count:
            thresholds.pop(0)
        previous_count = pending_count
    return union_all(assignments)


def cluster_by_pivot(
    entries: DataFrame, sets: DataFrame, similarity: Similarity, step: Stage
) -> DataFrame:
    """Return each indexed set's pivot id (``family``), whether it matches that pivot (``linked``), and its delta.

    Sets without a pivot form singleton clusters, so pivot selection affects the join's cost but never its result.
    """
    assignments = _assign_pivots_iteratively(
        entries, sets, similarity, step
    ).withColumn("linked", _is_near_pivot(similarity))
    empty_array = F.array().cast("array<long>")
    defaults = {
        "family": F.col("set_id"),
        "linked": F.lit(True),
        "added": empty_array,
        "dropped": empty_array,
    }
    members = entries.select("set_id").distinct().join(assignments, "set_id", "left")
    return step(
        members.select(
            "set_id",
            *(F.ifnull(name, value).alias(name) for name, value in defaults.items()),
        )
    )


def chunk_clusters(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Split clusters into small chunks, returning ``family``, ``pack`` (the chunk key), ``pivot`` and ``members``.

    Either all members of a chunk match the pivot or none do, as indicated by ``pack.linked``.
    """
    weight = F.sum(F.size("added") + F.size("dropped") + _MEMBER_WEIGHT)
    chunk_counts = members.groupBy("family", "linked").agg(
        F.ceil(weight / _PACK_WEIGHT).alias("packs")
    )
    chunk_key = make_struct(
        linked=F.col("linked"), number=F.pmod(F.xxhash64("set_id"), "packs")
    )
    salted_members = join_aggregate(
        members, chunk_counts, ["family", "linked"]
    ).withColumn("pack", chunk_key)
    # Repartition to avoid skew: the aggregate would reuse the join's partitioning, with a whole cluster in one task.
    chunks = salted_members.repartition("family", "pack").groupBy("family", "pack")
    chunks = chunks.agg(
        F.collect_list(F.struct("set_id", "added", "dropped")).alias("members")
    )
    return _with_shingles(chunks, sets, "family", "pivot", members).select(
        "family", "pack", "pivot", "members"
    )


class _Changes(NamedTuple):
    """Sparse deltas between a chunk's members and their pivot: one ``sign`` per ``owner`` and ``shingle``."""

    set_ids: np.ndarray
    owner: np.ndarray
    shingle: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(cls, members: list[dict]) -> "_Changes":
        deltas = [member[field] for member in members for field in ("added", "dropped")]
        owner, is_dropped = np.divmod(
            np.repeat(np.arange(len(deltas)), list(map(len, deltas))), 2
        )
        set_ids = np.array([member["set_id"] for member in members])
        return cls(
            set_ids,
            owner,
            np.fromiter(chain.from_iterable(deltas), np.int64),
            1 - 2 * is_dropped,
        )

    def gain(self, within: np.ndarray | None = None) -> np.ndarray:
        """Return each member's net shingle count relative to the pivot, optionally restricted to ``within``."""
        weights = (
            self.sign if within is None else self.sign * np.isin(self.shingle, within)
        )
        return np.bincount(self.owner, weights, len(self.set_ids)).astype(np.int64)

    def matrix(self, shingles: np.ndarray) -> np.ndarray:
        """Build a dense member-by-shingle sign matrix. ``shingles`` must be sorted."""
        signs = np.zeros((len(self.set_ids), len(shingles)), np.float32)
        mask = np.isin(self.shingle, shingles)
        signs[self.owner[mask], np.searchsorted(shingles, self.shingle[mask])] = (
            self.sign[mask]
        )
        return signs


def _intersection_sizes(
    left_pivot: np.ndarray,
    left_deltas: _Changes,
    right_pivot: np.ndarray,
    right_deltas: _Changes,
) -> np.ndarray:
    """Compute pairwise intersection sizes between two chunks by intersecting the pivots and applying the deltas."""
    pivot_overlaps = len(
        np.intersect1d(left_pivot, right_pivot, assume_unique=True)
    ) + right_deltas.gain(left_pivot)
    overlaps = pivot_overlaps + left_deltas.gain(right_pivot)[:, None]
    changed_by_both = np.intersect1d(left_deltas.shingle, right_deltas.shingle)
    for start in range(0, len(changed_by_both), _SHINGLE_BATCH_SIZE):
        shingles = changed_by_both[start : start + _SHINGLE_BATCH_SIZE]
        overlaps += (
            left_deltas.matrix(shingles) @ right_deltas.matrix(shingles).T
        ).astype(np.int64)
    return overlaps


def _spanning_edges(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the (row, column) edges of a spanning forest of the bipartite graph given by a boolean matrix."""
    components = np.arange(linked.shape[1])
    for row in np.flatnonzero(linked.any(axis=1)):
        columns = np.flatnonzero(linked[row])
        adjacent_components, first_indices = np.unique(
            components[columns], return_index=True
        )
        components[np.isin(components, adjacent_components)] = adjacent_components[0]
        yield from ((row, column) for column in columns[first_indices])


def _find_chunk_edges(
    similarity: Similarity, every_link: bool, connected: bool, *tile
) -> Iterator[tuple]:
    """Yield similarity edges between two chunks. If both are internally ``connected``, one edge connects them."""
    left_pivot, left_members, right_pivot, right_members = tile
    left_deltas = _Changes.of(left_members)
    right_deltas = _Changes.of(right_members)
    overlaps = _intersection_sizes(left_pivot, left_deltas, right_pivot, right_deltas)
    left_sizes = len(left_pivot) + left_deltas.gain()
    right_sizes = len(right_pivot) + right_deltas.gain()
    linked = similarity.links(overlaps, left_sizes[:, None], right_sizes)
    if left_deltas.set_ids[0] in right_deltas.set_ids:
        linked &= left_deltas.set_ids[:, None] < right_deltas.set_ids
    for row, column in (
        np.argwhere(linked)
        if every_link
        else islice(_spanning_edges(linked), 1 if connected else None)
    ):
        overlap = overlaps[row, column]
        endpoints = sorted((left_deltas.set_ids[row], right_deltas.set_ids[column]))
        yield *endpoints, overlap / (left_sizes[row] + right_sizes[column] - overlap)


def verified_links(
    candidates: DataFrame, chunks: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    """Return edges (``a``, ``b``, ``jaccard``) within clusters and between candidate pairs (``family``, ``other``).

    Unless ``every_link`` is set, return only enough edges to preserve connectivity alongside the member-to-pivot edges.
    """
    right_chunks = chunks.toDF("other", "other_pack", "other_pivot", "other_members")
    left_keys = chunks.select("family", "pack")
    right_keys = right_chunks.select("other", "other_pack")
    intra_cluster = left_keys.filter(
        F.lit(every_link) | ~F.col("pack.linked")
    ).withColumn("other", F.col("family"))
    key_pairs = (
        candidates.join(left_keys, "family")
        .unionByName(intra_cluster)
        .join(right_keys, "other")
    )
    key_pairs = key_pairs.filter(
        (F.col("family") != F.col("other")) | (F.col("pack") <= F.col("other_pack"))
    )
    chunk_pairs = key_pairs.join(chunks, ["family", "pack"]).join(
        right_chunks, ["other", "other_pack"]
    )
    connected = F.col("pack.linked") & F.col("other_pack.linked")
    chunk_pairs = chunk_pairs.select(
        connected.alias("connected"), "pivot", "members", "other_pivot", "other_members"
    )
    return map_rows(
        chunk_pairs,
        partial(_find_chunk_edges, similarity, every_link),
        "a long, b long, jaccard double",
    )
