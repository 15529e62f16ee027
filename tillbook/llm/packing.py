"""Order-preserving sequence packing, with split points chosen by dynamic programming.

Each run (a batch of consecutive documents) is treated as one token stream and split into training sequences. The cost
of a packing is its total padding plus a penalty for every split inside a document. The optimal packing up to a split
extends the best packing that ends at most one sequence earlier. A monotonic queue tracks that sliding-window minimum,
so the search takes linear time.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from tillbook.llm.tokens import (
    BLOCK_BYTES,
    EncodedDocument,
    Vocabulary,
    first_sequence_id,
    map_blocks,
)

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class SplitPenalties:
    """Split penalties, measured in padding tokens. Splitting at a document boundary has no penalty.

    A sentence longer than ``sentence_step`` tokens may also be split every ``sentence_step`` tokens.
    """

    between_sentences: int = 32
    inside_sentence: int = 256
    sentence_step: int = 64


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the split points that minimise padding plus penalties, including the first and last positions.

    ``positions`` must be in ascending order, with adjacent positions at most ``capacity`` apart.
    """
    predecessors = [0] * len(positions)
    # A sequence from a to b needs capacity - b + a padding tokens, so the best start minimises cost plus position.
    candidates = deque([(positions[0], 0)])
    for index in range(1, len(positions)):
        while positions[candidates[0][1]] < positions[index] - capacity:
            candidates.popleft()
        min_cost, predecessors[index] = candidates[0]
        cost = min_cost + capacity + penalties[index]
        while candidates and candidates[-1][0] >= cost:
            candidates.pop()
        candidates.append((cost, index))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def _find_candidate_splits(
    docs: list[EncodedDocument],
    doc_bounds: np.ndarray,
    capacity: int,
    costs: SplitPenalties,
) -> tuple[list, list]:
    sentence_bounds = np.union1d(
        doc_bounds,
        np.concatenate(
            [offset + doc.sentence_ends for doc, offset in zip(docs, doc_bounds)]
        ),
    )
    step = min(costs.sentence_step, capacity)
    long_sentences = np.flatnonzero(np.diff(sentence_bounds) > step)
    inner_splits = [
        np.arange(sentence_bounds[i] + step, sentence_bounds[i + 1], step)
        for i in long_sentences
    ]
    positions = np.sort(np.concatenate([sentence_bounds, *inner_splits]))
    penalties = np.full(len(positions), costs.inside_sentence)
    penalties[np.searchsorted(positions, sentence_bounds)] = costs.between_sentences
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), penalties.tolist()


def _pieces(
    capacity: int,
    costs: SplitPenalties,
    block: int,
    runs: Iterator[list[EncodedDocument]],
) -> Iterator[tuple]:
    first_id = first_sequence_id(block)
    for docs in runs:
        doc_bounds = np.cumsum([0, *(len(doc.ids) for doc in docs)])
        splits = np.array(
            find_optimal_splits(
                *_find_candidate_splits(docs, doc_bounds, capacity, costs), capacity
            )
        )
        segment_bounds = np.union1d(doc_bounds, splits)
        doc_indices, seq_indices = (
            np.searchsorted(bounds, segment_bounds[:-1], "right") - 1
            for bounds in (doc_bounds, splits)
        )
        for position, length, doc_index, seq_index in zip(
            segment_bounds, np.diff(segment_bounds), doc_indices, seq_indices
        ):
            doc, start = docs[doc_index], position - doc_bounds[doc_index]
            ids = doc.ids[start : start + length].tobytes()
            yield doc.doc_id, start, length, len(
                doc.ids
            ), first_id + seq_index, position - splits[seq_index], ids
        first_id += len(splits) - 1


def pack_in_order(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    costs: SplitPenalties = SplitPenalties(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity`` tokens, preserving ``doc_id`` order.

    Returns one row per document segment: ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its
    ``length``, its ``offset`` in sequence ``sequence_id``, and its token ``ids`` as little-endian 32-bit integers.
    Null or empty text produces only the end-of-document token. Rows with a null ``doc_id`` are dropped, and the rest
    are deduplicated by ``doc_id``. The packing is optimal within each block of about ``block_bytes``, with ties
    broken in favour of later splits.
    """
    return map_blocks(
        docs, vocabulary, block_bytes, partial(_pieces, capacity, costs), _PIECES_SCHEMA
    )
