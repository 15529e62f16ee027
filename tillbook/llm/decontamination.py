"""Detect benchmark contamination in training text using spaced seeds (Ma, Tromp and Li, Bioinformatics 2002).

A seed hashes the words at the 1 positions of a fixed mask and ignores the 0 positions, so it tolerates substitutions
that break every long n-gram. Documents are joined to benchmark items on seed hash, and each candidate alignment is
verified word by word. Words are alphanumeric runs, compared case-insensitively.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_zero
from tillbook.llm.corpus import (
    select_id_and_bytes,
    deduplicate_by_id,
    split_by_ids,
    to_utf8_bytes,
)
from tillbook.llm.hashing import plain_words, word_hashes
from tillbook.llm.tasks import map_partitions, map_rows, unnest
from tillbook.operators.rows import repartition_if_small, union_all
from tillbook.sources.folders import scratch, stage

# 2**64 divided by the golden ratio: an odd multiplier with good bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BLOOM_FILTER_BITS = 1 << 26
_BLOOM_FILTER_SHIFTS = (38, 12)


@dataclass(frozen=True)
class OverlapRule:
    """A document overlaps an item if they share a span of ``window`` words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items with fewer than ``shortest_item`` words are
    ignored because they would match by chance. The ``masks`` are validated to ensure they detect every such overlap.
    """

    window: int = 13
    substitutions: int = 2
    shortest_item: int = 8
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        mismatch_patterns = combinations(range(self.window), self.substitutions)
        if not (
            self._finds(self.shortest_item, ())
            and all(
                self._finds(self.window, positions) for positions in mismatch_patterns
            )
        ):
            raise ValueError(
                f"The masks {self.masks} would miss some of the overlaps that the rule describes."
            )

    def _finds(self, length: int, mismatches: tuple[int, ...]) -> bool:
        shifted_masks = (
            ("0" * offset + mask).ljust(length, "0")
            for mask in self.masks
            for offset in range(length - len(mask) + 1)
        )
        return any(
            all(shifted_mask[pos] == "0" for pos in mismatches)
            for shifted_mask in shifted_masks
        )

    def seeds(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Yield one array per mask, containing the seed hash at every valid offset."""
        for mask_index, mask in enumerate(self.masks):
            hashes = np.full(max(len(words) - len(mask) + 1, 0), mask_index, np.uint64)
            for offset, bit in enumerate(mask):
                if bit == "1":
                    hashes += words[offset : offset + len(hashes)]
                    hashes *= _HASH_MULTIPLIER
            yield hashes

    def stretches(
        self, is_match: np.ndarray, item_length: int
    ) -> Iterator[tuple[int, int]]:
        """Merge an alignment's matching windows into maximal spans, trimmed to start and end on a matching word."""
        length, max_mismatches = (
            (self.window, self.substitutions)
            if item_length >= self.window
            else (item_length, 0)
        )
        cumulative_matches = np.append(0, is_match.cumsum())
        starts = np.flatnonzero(
            cumulative_matches[length:] - cumulative_matches[:-length]
            >= length - max_mismatches
        )
        for run in (
            np.split(starts, np.flatnonzero(np.diff(starts) > length) + 1)
            if len(starts)
            else ()
        ):
            match_positions = run[0] + np.flatnonzero(
                is_match[run[0] : run[-1] + length]
            )
            yield match_positions[0], match_positions[-1] + 1


def _hash_item(item_id: int, item_key: int, text: bytes) -> Iterator[tuple]:
    yield item_id, item_key, word_hashes(plain_words(text)).view(np.int64)


def _item_seeds(rule: OverlapRule, item_key: int, words: np.ndarray) -> Iterator[tuple]:
    for seeds in rule.seeds(words.view(np.uint64)):
        yield item_key, seeds.view(np.int64), np.arange(len(seeds))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a fixed-size 8 MB Bloom filter of the seeds. False positives only increase the input to the join."""
    bit_indices = (
        F.shiftrightunsigned("seed", shift) % _BLOOM_FILTER_BITS
        for shift in _BLOOM_FILTER_SHIFTS
    )
    bits = seeds.select(F.explode(F.array(*bit_indices)).alias("place"))
    blocks = (
        bits.groupBy(F.shiftright("place", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))"))
        .toArrow()
    )
    bitset = np.zeros(_BLOOM_FILTER_BITS // 64, "<i8")
    bitset[blocks[0].to_numpy()] = blocks[1].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(
    rule: OverlapRule, bloom: np.ndarray, doc_id: int, text: bytes
) -> Iterator[tuple]:
    for seeds in rule.seeds(word_hashes(plain_words(text))):
        positions = np.arange(len(seeds))
        for shift in _BLOOM_FILTER_SHIFTS:
            bit_indices = (seeds[positions] >> shift & _BLOOM_FILTER_BITS - 1).view(
                np.int64
            )
            positions = positions[bloom[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1]
        if len(positions):
            yield doc_id, seeds[positions].view(np.int64), positions


def _compare_alignments(
    rule: OverlapRule, words: np.ndarray, item_words: np.ndarray, shifts: np.ndarray
) -> Iterator[tuple]:
    """Yield the overlaps between a document and a benchmark item at each candidate alignment."""
    for shift in shifts:
        low = max(shift, 0)
        high = min(shift + len(item_words), len(words))
        is_match = words[low:high] == item_words[low - shift : high - shift]
        for start, end in rule.stretches(is_match, len(item_words)):
            yield low + start, low + start - shift, end - start, np.sum(
                ~is_match[start:end]
            )


def _verify_candidates(rule: OverlapRule, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Verify candidate items, hashing each document only once. A document's text row must precede its item rows."""
    for doc_id, doc_rows in groupby(rows, itemgetter(0)):
        _, text, *_ = next(doc_rows)
        words = word_hashes(plain_words(text)).view(np.int64)
        for *_, item_id, item_words, shifts in doc_rows:
            yield from (
                (doc_id, item_id, *overlap)
                for overlap in _compare_alignments(rule, words, item_words, shifts)
            )


def _compute_overlaps(
    texts: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    item_id = F.col("item_id").cast("long")
    text = to_utf8_bytes("text")
    distinct_items = benchmark.select(
        item_id, F.xxhash64(item_id, text), text
    ).distinct()
    with scratch(texts.sparkSession) as step:
        items = map_rows(
            distinct_items, _hash_item, "item_id long, item_key long, words array<long>"
        )
        items = step(items.filter(F.size("words") >= rule.shortest_item))
        schema = "item_key long, seed array<long>, item_position array<long>"
        seeds = step(
            unnest(map_rows(items.drop("item_id"), partial(_item_seeds, rule), schema))
        )
        prefilter = partial(_probe_bloom_filter, rule, _build_bloom_filter(seeds))
        hits = unnest(
            map_rows(
                repartition_if_small(texts),
                prefilter,
                "doc_id long, seed array<long>, position array<long>",
            )
        )
        shifts = F.collect_set(F.col("position") - F.col("item_position")).alias(
            "shifts"
        )
        alignments = step(
            hits.join(seeds, "seed").groupBy("doc_id", "item_key").agg(shifts)
        )
        candidate_docs, _ = split_by_ids(texts, alignments)
        candidate_items = alignments.join(items, "item_key").select(
            "doc_id", "item_id", "words", "shifts"
        )
        rows = (
            union_all([candidate_docs, candidate_items])
            .repartition("doc_id")
            .sortWithinPartitions("doc_id", F.isnull("text"))
        )
        schema = "doc_id long, item_id long, start long, item_start long, length long, substitutions long"
        return stage(map_partitions(rows, partial(_verify_candidates, rule), schema))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every document span that overlaps an item in ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``item_id``, ``start`` and ``item_start`` (zero-based word offsets), ``length`` and
    ``substitutions``. Null and empty texts never match. Benchmark rows are deduplicated, and items with a null or
    non-unique id are still searched for. Documents with a null id are dropped, and the rest are deduplicated
    by id.
    """
    return _compute_overlaps(
        select_id_and_bytes(deduplicate_by_id(docs)), benchmark, rule
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` (overlapping items) and ``longest_overlap`` per document."""
    overlaps_by_doc = find_overlaps(docs, benchmark, rule).groupBy("doc_id")
    summary = overlaps_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("items"),
        F.max("length").alias("longest"),
    )
    doc_ids = docs.select("doc_id").dropna().distinct()
    return doc_ids.join(summary, "doc_id", "left").select(
        "doc_id",
        F.col("items").isNotNull().alias("contaminated"),
        null_to_zero("items").alias("n_items"),
        null_to_zero("longest").alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    docs = deduplicate_by_id(docs)
    _, clean_docs = split_by_ids(
        docs, _compute_overlaps(select_id_and_bytes(docs), benchmark, rule)
    )
    return clean_docs
