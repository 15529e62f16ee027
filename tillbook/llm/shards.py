"""Binary training shards built with best-fit-decreasing bin packing (Ding et al., ICML 2024).

Only documents longer than a sequence are split. Within each block, segments are assigned, longest first, to the
sequence with the smallest remaining capacity that fits them. A segment tree over the remaining capacities finds that
sequence in logarithmic time.
"""

import io
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.files import new_file, open_file, prepare_task_dir
from tillbook.llm.tasks import map_rows
from tillbook.llm.tokens import (
    BLOCK_BYTES,
    ID_TYPE,
    EncodedDocument,
    Vocabulary,
    first_sequence_id,
    map_blocks,
)
from tillbook.sources.folders import Folder

_MANIFEST_SCHEMA = "file string, first_sequence_id long, n_sequences long, n_segments long, n_tokens long"
_SEGMENTS_SCHEMA = "doc_id long, start long, length long, sequence_id long, offset long, file string, ids binary"


class Shard(NamedTuple):
    """The arrays stored in one ``.npz`` shard file.

    ``ids`` has one padded row per sequence, stored as 16-bit integers if the token ids fit. The segments of row r are
    the slice ``row_segments[r]:row_segments[r + 1]`` of ``doc_ids``, ``starts`` (within the document) and
    ``cumulative_lengths`` (within the row). ``position_resets`` is a bitmask with one bit per token, set where a
    segment or the padding begins.
    """

    ids: np.ndarray
    position_resets: np.ndarray
    row_segments: np.ndarray
    cumulative_lengths: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray

    def segment_bounds(self, row: int) -> np.ndarray:
        """Return the row's cumulative segment lengths with a leading 0, as variable-length attention expects."""
        return np.append(
            0,
            self.cumulative_lengths[
                self.row_segments[row] : self.row_segments[row + 1]
            ],
        )

    def position_ids(self, row: int) -> np.ndarray:
        """Return each token's position within its segment."""
        offsets = np.arange(self.ids.shape[1])
        return offsets - np.maximum.accumulate(
            offsets * np.unpackbits(self.position_resets[row], count=len(offsets))
        )


class _CapacitySegmentTree:
    """Max segment tree that indexes open sequences by remaining capacity.

    Leaf r holds r if any sequence has that remaining capacity, and 0 otherwise.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._sequences = defaultdict(list)

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._sequences[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])

    def put(self, seq_index: int, remaining: int) -> None:
        self._sequences[remaining].append(seq_index)
        self._refresh(remaining)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length``. Return its index and remaining capacity, or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        seq_index = self._sequences[remaining].pop()
        self._refresh(remaining)
        return seq_index, remaining


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack segments into sequences and return each sequence as a list of indices into ``lengths``.

    Lengths must be between 1 and ``capacity``. Segments of equal length are assigned in input order.
    """
    tree = _CapacitySegmentTree(capacity)
    sequences = defaultdict(list)
    for index in sorted(range(len(lengths)), key=lambda index: -lengths[index]):
        seq_index, remaining = tree.take_tightest(lengths[index]) or (
            len(sequences),
            capacity,
        )
        sequences[seq_index].append(index)
        tree.put(seq_index, remaining - lengths[index])
    return list(sequences.values())


def _pack_shard(docs: list[EncodedDocument], capacity: int, pad_id: int) -> Shard:
    splits = (
        (doc, start) for doc in docs for start in range(0, len(doc.ids), capacity)
    )
    segments = [
        (doc.doc_id, start, doc.ids[start : start + capacity]) for doc, start in splits
    ]
    sequences = best_fit_decreasing([len(ids) for *_, ids in segments], capacity)
    fits_uint16 = max(pad_id, *(doc.ids.max() for doc in docs)) < 1 << 16
    padded_ids = np.full(
        (len(sequences), capacity), pad_id, "<u2" if fits_uint16 else ID_TYPE
    )
    resets = np.zeros((len(sequences), capacity + 1), bool)
    segment_metadata = []
    for row, segment_indices in enumerate(sequences):
        end = 0
        for doc_id, start, ids in map(segments.__getitem__, segment_indices):
            begin, end = end, end + len(ids)
            padded_ids[row, begin:end] = ids
            resets[row, begin] = resets[row, end] = True
            segment_metadata.append((end, doc_id, start))
    row_segments = np.cumsum([0, *map(len, sequences)])
    return Shard(
        padded_ids,
        np.packbits(resets[:, :capacity], axis=1),
        row_segments,
        *np.array(segment_metadata, np.int64).T,
    )


def _write_block(
    folder: str,
    capacity: int,
    pad_id: int,
    block: int,
    runs: Iterator[list[EncodedDocument]],
) -> Iterator[tuple]:
    """Write one shard per run and yield its manifest row.

    File names and contents are deterministic, so task retries are idempotent.
    """
    first_id = first_sequence_id(block)
    for run_index, docs in enumerate(runs):
        name = f"shard-{block:08d}-{run_index:04d}.npz"
        shard = _pack_shard(docs, capacity, pad_id)
        buffer = io.BytesIO()
        np.savez(buffer, **shard._asdict())
        with new_file(folder, name) as file:
            file.write(buffer.getbuffer())
        yield name, first_id, len(shard.ids), len(shard.doc_ids), sum(
            len(doc.ids) for doc in docs
        )
        first_id += len(shard.ids)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    pad_id: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Write a ``Shard`` per block of about ``block_bytes`` of text to ``output_dir/shards`` and return the manifest.

    The manifest is committed last and is the authoritative list of shard files. The write fails if a manifest already
    exists. Every token is written exactly once. Null or empty text produces only the end-of-document token. Rows with
    a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``.
    """
    write_block = partial(
        _write_block,
        prepare_task_dir(docs.sparkSession, f"{output_dir}/shards"),
        capacity,
        pad_id,
    )
    map_blocks(
        docs, vocabulary, block_bytes, write_block, _MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")
    return read_manifest(docs.sparkSession, output_dir)


def read_manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per shard: ``file``, ``first_sequence_id``, ``n_sequences``, ``n_segments`` and ``n_tokens``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")


def load_shard(content: bytes) -> Shard:
    """Deserialise a shard from the bytes of an ``.npz`` file."""
    return Shard(**np.load(io.BytesIO(content)))


def _read_shard_segments(folder: str, name: str, first_id: int) -> Iterator[tuple]:
    with open_file(folder, name) as file:
        shard = load_shard(file.read())
    doc_positions = zip(shard.doc_ids.tolist(), shard.starts.tolist())
    for row, ids in enumerate(shard.ids):
        bounds = shard.segment_bounds(row).tolist()
        for begin, end in zip(bounds, bounds[1:]):
            yield *next(doc_positions), end - begin, first_id + row, begin, name, ids[
                begin:end
            ].astype(ID_TYPE).tobytes()


def read_segments(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read one row per segment, with its document, location and token ``ids`` as little-endian 32-bit integers."""
    files = read_manifest(spark, output_dir).select("file", "first_sequence_id")
    read_shard = partial(
        _read_shard_segments, Folder(spark, f"{output_dir}/shards").path
    )
    return map_rows(
        files.repartition(spark.sparkContext.defaultParallelism),
        read_shard,
        _SEGMENTS_SCHEMA,
    )
