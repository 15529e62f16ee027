"""Cross-document substring deduplication using level-wise window doubling.

A window of words can only be a duplicate if all its sub-windows are. Short windows are therefore matched across the
corpus first, and only the duplicates are doubled in length and matched again. This repeats until no candidates remain
or they reach the full window length. The default levels are 13, 25 and 50 words.

At the first level, each full window is represented by its minimizer, the sub-window with the smallest hash. This is
then extended by a rule that depends only on the full window. Identical windows therefore share a key at every level,
so there are no false negatives, while the first shuffle has only about one row per twenty words. A representative
sub-window is called a probe. It begins at ``start`` and represents the full windows whose start positions range from
``first`` to ``last``. Its join key is the pair of 64-bit hashes of its two halves.

A first-level probe, or seed, also has a hash of its ``passage``, the words covered by its full windows. If an earlier
document contains the same passage, all those windows are duplicates and skip the remaining levels. As a result, only
the ends of a long duplicated span reach the last level, which needs one row per word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import make_struct, evaluate_once
from tillbook.llm.corpus import (
    select_id_and_bytes,
    deduplicate_by_id,
    sieve_by_ids,
    split_words,
)
from tillbook.llm.hashing import rolling_reduce, word_hashes
from tillbook.llm.tasks import map_rows, unnest
from tillbook.operators.rows import repartition_if_small
from tillbook.sources.folders import Stage, scratch, stage

_PROBES_SCHEMA = "doc_id long, head array<long>, tail array<long>, start array<int>, first array<int>, last array<int>"
_SEEDS_SCHEMA = f"{_PROBES_SCHEMA}, passage array<long>"
_JOIN_KEY = ["head", "tail"]
_POSITION_COLUMNS = ["doc_id", "start", "first", "last"]
_POSITION_BITS = 32


def level_lengths(window: int, seed_length: int) -> list[int]:
    """Return the window length of each level in ascending order.

    ``window`` is halved at least once, rounding up, until the length is at most ``seed_length`` words.
    """
    if window < 2 or seed_length < 1:
        raise ValueError("A window needs at least two words and a seed at least one.")
    lengths = [window]
    while len(lengths) < 2 or lengths[0] > seed_length:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _build_probes(
    doc_id: int,
    words: np.ndarray,
    length: int,
    window_starts: np.ndarray,
    starts: np.ndarray,
) -> tuple:
    """Build one probe for each group of consecutive full windows that share a probe start position."""
    breaks = np.flatnonzero((np.diff(starts) != 0) | (np.diff(window_starts) != 1))
    first_indices = np.append(0, breaks + 1)
    last_indices = np.append(breaks, len(window_starts) - 1)
    starts, half_length = starts[first_indices], (length + 1) // 2
    half_hashes = rolling_reduce(words, half_length).view(np.int64)
    positions = (
        column.astype(np.int32)
        for column in (
            starts,
            window_starts[first_indices],
            window_starts[last_indices],
        )
    )
    return (
        doc_id,
        half_hashes[starts],
        half_hashes[starts + length - half_length],
        *positions,
    )


def _generate_seeds(
    window: int, length: int, doc_id: int, text: bytes
) -> Iterator[tuple]:
    words = word_hashes(text.split())
    if len(words) >= window:
        hashes = rolling_reduce(words, length)
        indexed_hashes = hashes << _POSITION_BITS | np.arange(
            len(hashes), dtype=np.uint64
        )
        seed_starts = rolling_reduce(
            indexed_hashes, window - length + 1, np.minimum
        ) % (1 << _POSITION_BITS)
        *probes, firsts, lasts = _build_probes(
            doc_id,
            words,
            length,
            np.arange(len(seed_starts)),
            seed_starts.astype(np.int64),
        )
        hash_bytes = words.tobytes()
        item_size = words.itemsize
        bounds = zip(firsts.tolist(), (lasts + window).tolist())
        passage_hashes = word_hashes(
            [hash_bytes[begin * item_size : end * item_size] for begin, end in bounds]
        )
        yield *probes, firsts, lasts, passage_hashes.view(np.int64)


def _extend_probes(
    window: int,
    shorter: int,
    length: int,
    doc_id: int,
    text: bytes,
    *probes: np.ndarray,
) -> Iterator[tuple]:
    """Extend each probe to ``length`` words: to the right if it fits in its full window, otherwise to the left."""
    starts, firsts, lasts = probes
    counts = lasts - firsts + 1
    window_starts = np.arange(counts.sum()) + np.repeat(
        firsts - (counts.cumsum() - counts), counts
    )
    starts = np.repeat(starts, counts)
    starts = np.where(
        starts + length <= window_starts + window,
        starts,
        np.maximum(window_starts, starts + shorter - length),
    )
    yield _build_probes(
        doc_id, word_hashes(text.split()), length, window_starts, starts
    )


def _join_earliest_doc(
    probes: DataFrame, key: list[str], step: Stage, how: str = "inner"
) -> DataFrame:
    """Join probes to the smallest ``doc_id`` per ``key``, as ``earliest``, for keys found in multiple documents."""
    doc_id_ranges = probes.groupBy(key).agg(
        F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest")
    )
    return probes.join(
        step(doc_id_ranges.filter(F.col("earliest") < F.col("latest")).drop("latest")),
        key,
        how,
    )


def _filter_repeated_probes(
    probes: DataFrame, stage_result: Stage, with_earliest: bool
) -> DataFrame:
    """Return probes found in multiple documents. Include the earliest document's only if ``with_earliest`` is set."""
    with scratch(probes.sparkSession) as step:
        repeated = _join_earliest_doc(step(unnest(probes)), _JOIN_KEY, step)
        if not with_earliest:
            repeated = repeated.filter(F.col("doc_id") > F.col("earliest"))
        return stage_result(repeated.select(_POSITION_COLUMNS))


def _split_repeated_seeds(
    seeds: DataFrame, stage_result: Stage
) -> tuple[DataFrame, DataFrame]:
    """Split seeds found in multiple documents into confirmed duplicates and remaining candidates.

    A seed is a confirmed duplicate if an earlier document has the same passage.
    """
    with scratch(seeds.sparkSession) as step:
        repeated = step(
            _join_earliest_doc(step(unnest(seeds)), _JOIN_KEY, step).select(
                *_POSITION_COLUMNS, "head", "passage"
            )
        )
        is_duplicate = F.ifnull(
            F.col("doc_id") > F.col("earliest"), F.lit(False)
        ).alias("copied")
        flagged = stage_result(
            _join_earliest_doc(repeated, ["passage", "head"], step, "left").select(
                *_POSITION_COLUMNS, is_duplicate
            )
        )
    return flagged.filter("copied").select(_POSITION_COLUMNS), flagged.filter(
        ~F.col("copied")
    ).select(_POSITION_COLUMNS)


def _group_by_document(probes: DataFrame) -> DataFrame:
    sorted_probes = F.sort_array(
        F.collect_list(F.struct("first", "last", "start"))
    ).alias("own")
    grouped = probes.repartition("doc_id").groupBy("doc_id").agg(sorted_probes)
    return grouped.select("doc_id", "own.start", "own.first", "own.last")


def _merge_spans(window: int) -> Column:
    """Merge the full windows represented by a document's probes into disjoint word spans."""
    firsts, lasts = F.col("first"), F.col("last")
    begins = F.filter(
        firsts,
        lambda first, i: F.ifnull(first - F.get(lasts, i - 1) > window, F.lit(True)),
    )
    ends = F.filter(
        lasts,
        lambda last, i: F.ifnull(F.get(firsts, i + 1) - last > window, F.lit(True)),
    )
    return F.zip_with(
        begins, ends, lambda begin, last: make_struct(begin=begin, end=last + window)
    )


def _compute_repeated_spans(
    texts: DataFrame, window: int, seed_length: int
) -> DataFrame:
    lengths = level_lengths(window, seed_length)
    with scratch(texts.sparkSession) as step:
        seeds = map_rows(
            repartition_if_small(texts),
            partial(_generate_seeds, window, lengths[0]),
            _SEEDS_SCHEMA,
        )
        duplicates, candidates = _split_repeated_seeds(seeds, step)
        for prev_length, length in pairwise(lengths):
            if candidates.isEmpty():
                break
            candidate_docs = sieve_by_ids(texts, candidates)[0].join(
                _group_by_document(candidates), "doc_id"
            )
            probes = map_rows(
                candidate_docs,
                partial(_extend_probes, window, prev_length, length),
                _PROBES_SCHEMA,
            )
            candidates = _filter_repeated_probes(
                probes, step, with_earliest=length < window
            )
        return stage(
            _group_by_document(candidates.unionByName(duplicates)).select(
                "doc_id", _merge_spans(window).alias("spans")
            )
        )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans`` from the text, preserving each remaining word's trailing whitespace."""

    def select_remaining_words(words: Column) -> Column:
        begins = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["begin"], F.size(words))
        return F.flatten(
            F.zip_with(
                begins, ends, lambda begin, end: F.slice(words, begin + 1, end - begin)
            )
        )

    return F.concat_ws(
        "",
        evaluate_once(
            F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0), select_remaining_words
        ),
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, seed_length: int = 13
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are delimited by ASCII whitespace and compared exactly. Windows are matched against the original input, and
    repeats within a single document are ignored. Texts that are null or shorter than a window are unchanged. Rows
    with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.

    Returns one row per document: ``doc_id``, the original ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word positions, ``end`` exclusive) and the ``document`` struct, the input row with deduplicated text.
    """
    docs = deduplicate_by_id(docs)
    repeated_spans = _compute_repeated_spans(
        select_id_and_bytes(docs), window, seed_length
    )
    n_words = F.size(split_words("text")).cast("long").alias("n_words")
    document = F.struct("*").alias("document")
    candidate_docs, unchanged_docs = (
        part.select("doc_id", n_words, document)
        for part in sieve_by_ids(docs, repeated_spans)
    )
    text = F.col("document.text")
    spans = F.col("spans")
    cleaned_doc = F.col("document").withField(
        "text", F.when(spans.isNull(), text).otherwise(_remove_spans(text, spans))
    )
    empty_spans = F.array().cast(repeated_spans.schema["spans"].dataType)
    df = candidate_docs.join(repeated_spans, "doc_id", "left").withColumns(
        {"document": cleaned_doc, "spans": F.ifnull(spans, empty_spans)}
    )
    df = df.unionByName(unchanged_docs.withColumn("spans", empty_spans))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["begin"],
    )
    return df.select(
        "doc_id", "n_words", n_removed.alias("n_removed"), "spans", "document"
    )
