"""Language identification using rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile ranks a text's most frequent character n-grams. Each document is assigned the language whose profile has
the smallest out-of-place distance from its own.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from sys import maxunicode

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import select_id_and_bytes, to_utf8_bytes
from tillbook.llm.tasks import batch_by_bytes, map_partitions, map_rows, unnest
from tillbook.operators.ranking import top_per_group
from tillbook.operators.rows import repartition_if_small

UNDETERMINED = "und"
_SPACE_CODE_POINT = ord(" ")
_CODE_POINT_BITS = maxunicode.bit_length()
_COUNT_BATCH_BYTES = 1 << 20


@cache
def _letter_lookup_table() -> np.ndarray:
    code_points = np.arange(maxunicode + 1, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, _SPACE_CODE_POINT
    )


def _count_ngrams(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1- to 3-grams of the space-padded words as packed integers, with their counts."""
    padded = f" {text.decode(errors='replace').lower()} ".encode("utf-32-le")
    code_points = _letter_lookup_table()[np.frombuffer(padded, "<u4")].astype(np.int64)
    is_letter = code_points != _SPACE_CODE_POINT
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = np.concatenate(
        [
            code_points[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    return np.unique(ngrams, return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles. ``ranks`` has one row per n-gram in ``grams`` and one column per language; 0 means absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: bytes, doc_profile_size: int) -> tuple[str, float]:
        """Return the nearest language and its margin as a fraction of the runner-up's distance."""
        ngrams, counts = _count_ngrams(text)
        if not (len(ngrams) and self.languages):
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(doc_profile_size, self.size)]
        ]
        indices = np.minimum(np.searchsorted(self.grams, profile), len(self.grams) - 1)
        ranks = self.ranks[indices] * (self.grams[indices] == profile)[:, None]
        displacements = np.where(
            ranks > 0,
            np.abs(ranks - np.arange(1, len(profile) + 1)[:, None]),
            self.size,
        )
        distances = displacements.sum(axis=0).tolist()
        nearest, runner_up = sorted([*distances, self.size * len(profile)])[:2]
        return self.languages[distances.index(nearest)], (runner_up - nearest) / max(
            runner_up, 1
        )


def _count_ngrams_by_language(examples: Iterator[tuple]) -> Iterator[tuple]:
    for batch in batch_by_bytes(examples, _COUNT_BATCH_BYTES):
        texts_by_lang = defaultdict(list)
        for lang, text in batch:
            texts_by_lang[lang].append(text)
        yield from (
            (lang, *_count_ngrams(b" ".join(texts_by_lang[lang])))
            for lang in texts_by_lang
        )


def fit_profiles(
    labelled_docs: DataFrame, size: int = 1000, max_languages: int = 256
) -> LanguageProfiles:
    """Rank the ``size`` most frequent n-grams of each ``lang`` across its ``text``, including duplicate rows.

    Rows with a null language are skipped. Frequency ties are broken by length (shortest first), then by code point.
    Raises ``ValueError`` above ``max_languages * size`` entries, which bounds the size of the model sent to tasks.
    """
    examples = labelled_docs.select(
        F.col("lang").cast("string").alias("lang"), to_utf8_bytes("text").alias("text")
    ).dropna()
    partial_counts = unnest(
        map_partitions(
            repartition_if_small(examples),
            _count_ngrams_by_language,
            "lang string, gram array<long>, count array<long>",
        )
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("count")
    )
    top_ngrams = top_per_group(
        total_counts, ["lang"], [F.desc("count"), "gram"], size, "rank"
    )
    entries = top_ngrams.limit(max_languages * size + 1).toArrow()
    if len(entries) > max_languages * size:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    languages, column_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams, row_indices = np.unique(entries["gram"].to_numpy(), return_inverse=True)
    ranks = np.zeros((len(ngrams), len(languages)), np.min_scalar_type(size))
    ranks[row_indices, column_indices] = entries["rank"].to_numpy()
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, doc_profile_size: int = 300
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, using its ``doc_profile_size`` most frequent n-grams.

    The score is the margin over the runner-up, from 0 to 1; ties go to the language that sorts first. Returns 'und'
    with score 0 if the text is null or has no letters, or if ``profiles`` contains no languages.
    """
    return map_rows(
        repartition_if_small(select_id_and_bytes(docs)),
        lambda doc_id, text: [(doc_id, *profiles.identify(text, doc_profile_size))],
        "doc_id long, lang_pred string, score double",
    )
