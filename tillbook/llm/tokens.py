"""Document tokenisation in size-bounded batches (runs) that are independent of the input partitioning."""

import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillbook.llm.corpus import select_id_and_bytes, deduplicate_by_id
from tillbook.llm.tasks import batch_by_bytes, map_partitions
from tillbook.operators.ranking import with_exclusive_cumsum
from tillbook.sources.folders import stage

ID_TYPE = np.dtype("<u4")
BLOCK_BYTES = 8 << 20
_DOC_IDS_PER_BUCKET = 1024
_STOPS, _CLOSERS = ".!?", "\"')]"
_SENTENCE_END = re.compile(rf"[{_STOPS}][{re.escape(_CLOSERS)}]*\s|\n", re.ASCII)
_PIECE_CACHE_SIZE = 300_000
_ENCODE_BATCH_BYTES = 1 << 20

# Letters that normalisation only lowercases, and punctuation that cannot start a contraction or special token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = string.punctuation.replace("'", "").replace("<", "")
# Byte-level BPE alphabet: bytes that are not visible Latin-1 characters map to consecutive code points from 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_ALPHABET = {byte: byte for byte in range(256)} | {
    byte: 256 + i for i, byte in enumerate(_INVISIBLE_BYTES)
}


@dataclass(frozen=True)
class Vocabulary:
    """The JSON ``definition`` of a Hugging Face tokenizer, and the end-of-document token id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(
        cls, name: str = "word_bpe_49k.json", end_id: int = 2, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer file from ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need access to it."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
                encoding="utf-8"
            ),
            end_id,
        )


class EncodedDocument(NamedTuple):
    """A document's token ids, including the end-of-document token, and its sorted, exclusive sentence end offsets."""

    doc_id: int
    ids: np.ndarray
    sentence_ends: np.ndarray


class _PieceTokenCache(dict):
    """Lazily populated cache of packed token ids, keyed by piece: a word, its letters or its trailing punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if piece.strip(_LETTERS):
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = [
                token.id
                for token in self._merge(
                    piece.encode().decode("latin-1").translate(_BYTE_ALPHABET)
                )
            ]
        self[piece] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def of_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. 'Word,' and 'word.' share the cache entry for 'word'."""
        if len(self) > _PIECE_CACHE_SIZE:
            self.clear()
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        punctuation = pc.utf8_ltrim(words, _LETTERS)
        can_split = pc.equal(
            pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
            pc.binary_length(words),
        )
        word_parts = pc.if_else(can_split, pc.utf8_lower(letters), words), pc.if_else(
            can_split, punctuation, ""
        )
        pieces = pa.concat_arrays(word_parts).dictionary_encode()
        piece_ids = pa.array(
            map(self.__getitem__, pieces.dictionary.to_numpy(zero_copy_only=False)),
            pa.binary(),
        )
        ids = piece_ids.take(pieces.indices)
        return pc.binary_join_element_wise(
            ids[: len(words)], ids[len(words) :], b""
        ).cast(pa.large_binary())


class _Encoder:
    """Batch encoder that produces exactly the same ids as running the tokenizer on each full text.

    If the tokenizer uses an end-of-word suffix and ignores whitespace and case, each distinct word is tokenised only
    once, which is several times faster. A check on a sample text determines whether this fast path applies.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end, self._pieces = np.array(
            [vocabulary.end_id], ID_TYPE
        ), _PieceTokenCache(self._tokenizer)
        sample = [f" Words,  and\tlines.\n\n1 it's {_LETTERS}{_PUNCTUATION} "]
        self._word_by_word = bool(
            getattr(self._tokenizer.model, "end_of_word_suffix", None)
        ) and np.array_equal(
            next(self._from_words(sample))[0], next(self._from_texts(sample))[0]
        )

    def _from_words(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lines = pc.split_pattern(pa.array(texts, pa.string()), "\n")
        words_by_line = pc.ascii_split_whitespace(lines.flatten())
        words = words_by_line.flatten().dictionary_encode()
        encoded = self._pieces.of_words(words.dictionary).take(words.indices)
        word_offsets = np.append(
            0, pc.binary_length(encoded).to_numpy().cumsum() // ID_TYPE.itemsize
        )
        ids = np.frombuffer(encoded.buffers()[2], ID_TYPE, word_offsets[-1])
        line_offsets = word_offsets[words_by_line.offsets.to_numpy()]
        trimmed_words = pc.ascii_rtrim(words.dictionary, _CLOSERS)
        is_sentence_end = pc.not_equal(
            pc.ascii_rtrim(trimmed_words, _STOPS), trimmed_words
        ).take(words.indices)
        ends = np.sort(
            np.append(
                line_offsets,
                word_offsets[1:][is_sentence_end.to_numpy(zero_copy_only=False)],
            )
        )
        for begin, end in pairwise(line_offsets[lines.offsets.to_numpy()]):
            yield ids[begin:end], ends[
                ends.searchsorted(begin) : ends.searchsorted(end)
            ] - begin

    def _from_texts(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for text in texts:
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ends = [match.end() for match in _SENTENCE_END.finditer(text)]
            yield np.array(encoding.ids, ID_TYPE), np.searchsorted(
                [end for _, end in encoding.offsets], ends, "right"
            )

    def encode(self, docs: Sequence[tuple[int, bytes]]) -> Iterator[EncodedDocument]:
        for batch in batch_by_bytes(docs, _ENCODE_BATCH_BYTES):
            texts = [text.decode(errors="replace") for _, text in batch]
            encoded = (
                self._from_words(texts)
                if self._word_by_word
                else self._from_texts(texts)
            )
            for (doc_id, _), (ids, ends) in zip(batch, encoded):
                yield EncodedDocument(
                    doc_id,
                    np.concatenate([ids, self._end]),
                    ends[(ends > 0) & (ends < len(ids))],
                )


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> _Encoder:
    return _Encoder(vocabulary)


def _partition_by_block(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return ``block``, ``doc_id`` and ``text``, partitioned by block and sorted within partitions.

    Text sizes are summed per bucket of consecutive document ids (the ``cell`` column). Each bucket is assigned to a
    block based on the cumulative size of all preceding buckets.
    """
    spark = texts.sparkSession
    texts = texts.withColumn(
        "cell", F.col("doc_id") - F.pmod("doc_id", _DOC_IDS_PER_BUCKET)
    )
    bucket_sizes = texts.groupBy("cell").agg(F.sum(F.length("text") + 1).alias("size"))
    bucket_offsets = with_exclusive_cumsum(bucket_sizes, ["cell"], "size", "before")
    blocks = stage(
        bucket_offsets.select(
            "cell", F.expr(f"before DIV {block_bytes:d}").alias("block")
        )
    )
    df = texts.join(blocks, "cell").select("block", "doc_id", "text")
    # Assign blocks round-robin, because hash partitioning would cause significant skew across tasks.
    num_partitions = min(
        (blocks.agg(F.max("block")).first()[0] or 0) + 1,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartitionById(
        num_partitions, (F.col("block") % num_partitions).cast("int")
    ).sortWithinPartitions("block", "doc_id")


def map_blocks(
    docs: DataFrame,
    vocabulary: Vocabulary,
    block_bytes: int,
    transform: Callable[[int, Iterator[list[EncodedDocument]]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Tokenise the documents and return the rows yielded by ``transform(block, runs)`` for each block.

    Blocks are numbered in ``doc_id`` order and hold about ``block_bytes`` of text. A run is a batch of consecutive
    documents. Each block is a single run, unless very long texts or many tiny ones make it exceed the batch size.
    """

    def process_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block, block_rows in groupby(rows, itemgetter(0)):
            runs = batch_by_bytes((row[1:] for row in block_rows), 2 * block_bytes)
            yield from transform(
                block, (list(_get_encoder(vocabulary).encode(texts)) for texts in runs)
            )

    return map_partitions(
        _partition_by_block(select_id_and_bytes(deduplicate_by_id(docs)), block_bytes),
        process_partition,
        schema,
    )


def first_sequence_id(block: int) -> int:
    """Return the first id in the block's reserved sequence id range. Ids increase across blocks but have gaps."""
    return block << 32
