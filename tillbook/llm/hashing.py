"""Word tokenization and 64-bit hashing of words and word sequences."""

import re
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_PLAIN_WORD = re.compile(r"[^\W_]+")
# The two odd multipliers of the SplitMix64 generator.
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def plain_words(text: bytes) -> list[str]:
    """Tokenize text into lowercase alphanumeric words."""
    return _PLAIN_WORD.findall(text.decode(errors="replace").lower())


def word_hashes(words: Sequence[bytes | str]) -> np.ndarray:
    """Return one hash per word, deterministic across processes."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    mixed = left * _FIRST_MIX
    mixed ^= mixed >> 30
    mixed += right
    mixed *= _SECOND_MIX
    mixed ^= mixed >> 31
    return mixed


def rolling_reduce(values: np.ndarray, window_size: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window with ``merge`` in O(log ``window_size``) passes. Hashes each window by default."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = merge(values[:-step], values[step:])
        current_size += step
    return values
