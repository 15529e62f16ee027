"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., AIES 2019).

Abusive text often mentions its target, so an unregularised classifier learns to treat identity terms as toxic. To
reduce this bias, each labelled sentence containing an identity term is paired with a counterfactual about another
group, and training penalises the squared difference of their logits. The model is a logistic regression on word
stems, with feature selection done in Spark.
"""

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import select_id_and_bytes, to_utf8_bytes
from tillbook.llm.hashing import plain_words
from tillbook.llm.tasks import batch_by_bytes, map_partitions, map_rows
from tillbook.operators.rows import repartition_if_small
from tillbook.sources.folders import scratch

# Identity terms by category. Counterfactuals replace a term with another from the same tuple.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "mexican",
        "indian",
        "chinese",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "young"),
)
_SHORTEST_STEM, _LONGEST_STEM = 4, 9
_SENTENCE = re.compile(rb"[^.!?\n]+")
_COUNT_BATCH_BYTES = 4 << 20
# G-test critical value for a significance level of about 1e-5.
_MIN_G_STATISTIC = 19.5
_STEPS, _LEARNING_RATE = 400, 0.3
# L1 and L2 penalties on the stem weights, and a much stronger L2 penalty so that text length does not dominate.
_SPARSITY, _RIDGE, _SIZE_RIDGE = 0.3, 0.01, 1.0


def _stems(word: str) -> list[str]:
    """Return the word with an end-of-word marker, followed by its prefixes."""
    return [
        f"{word}$",
        *(
            word[:length]
            for length in range(_SHORTEST_STEM, min(len(word), _LONGEST_STEM) + 1)
        ),
    ]


class StemVocabulary:
    """A mapping from stems to feature indices."""

    def __init__(self, stems: Iterable[str]):
        self.numbers = {stem: index for index, stem in enumerate(sorted(stems))}
        self._heads = {stem.rstrip("$")[:_SHORTEST_STEM] for stem in self.numbers}

    def features(self, words: set[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse feature indices and values. Each value is log2(1 + number of distinct words with the stem)."""
        stems = chain.from_iterable(
            _stems(word) for word in words if word[:_SHORTEST_STEM] in self._heads
        )
        matches = np.array(
            [self.numbers[stem] for stem in stems if stem in self.numbers], np.int32
        )
        indices, counts = np.unique(matches, return_counts=True)
        return indices, np.log2(1 + counts)


def _length_feature(words: set[str]) -> float:
    """Return the log-scaled word count, which lets the model correct for chance stem matches in long texts."""
    return float(np.log1p(len(words) / 100))


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression model for toxicity."""

    stems: StemVocabulary
    weights: np.ndarray
    size_weight: float
    bias: float

    def score(self, text: bytes) -> float:
        """Return the probability that the text is toxic."""
        words = set(plain_words(text))
        indices, values = self.stems.features(words)
        return float(
            _sigmoid(
                self.bias
                + self.size_weight * _length_feature(words)
                + self.weights[indices] @ values
            )
        )


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample the distinct examples with the lowest hashes. Only hashes are sorted, so no task receives all the texts."""
    hashes_df = (
        labelled_df.select("draw").distinct().orderBy("draw").limit(max_examples)
    )
    return labelled_df.filter(
        F.col("draw") <= F.lit(hashes_df.agg(F.max("draw")).first()[0])
    ).dropDuplicates(["draw"])


def _count_stems(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Count the words with each stem in clean and toxic texts. The empty stem holds the total word counts."""
    for batch in batch_by_bytes(examples, _COUNT_BATCH_BYTES):
        words_by_label = (Counter(), Counter())
        stems_by_label = (Counter(), Counter())
        for text, toxic in batch:
            words_by_label[toxic].update(set(plain_words(text)))
        for word_counts, stem_counts in zip(words_by_label, stems_by_label):
            for word, count in word_counts.items():
                for stem in ("", *_stems(word)):
                    stem_counts[stem] = stem_counts.get(stem, 0) + count
        clean, toxic = stems_by_label
        yield from (
            (stem, clean.get(stem, 0), toxic.get(stem, 0))
            for stem in clean.keys() | toxic.keys()
        )


def _select_toxic_stems(counts_df: DataFrame, max_stems: int) -> StemVocabulary:
    """Select the stems most significantly overrepresented in toxic texts, using the G-test."""
    totals = counts_df.filter(F.col("stem") == "").first()
    if totals is None or not (totals.toxic and totals.clean):
        return StemVocabulary([])
    toxic_rate = totals.toxic / (totals.toxic + totals.clean)
    stem_count = F.col("toxic") + F.col("clean")

    def g_test_term(label: str, expected_rate: float) -> Column:
        return (
            2
            * F.col(label)
            * F.log(F.greatest(label, F.lit(1)) / (stem_count * expected_rate))
        )

    g_statistic = g_test_term("toxic", toxic_rate) + g_test_term(
        "clean", 1 - toxic_rate
    )
    significant_df = counts_df.filter(
        (F.col("toxic") > stem_count * toxic_rate) & (g_statistic >= _MIN_G_STATISTIC)
    )
    return StemVocabulary(
        row.stem
        for row in significant_df.orderBy(g_statistic.desc(), "stem")
        .limit(max_stems)
        .collect()
    )


def swap_identity_terms(
    words: Sequence[str], alternatives: dict[str, Sequence[str]]
) -> list[str]:
    """Replace each identity term with an alternative, chosen deterministically from a hash of the sentence."""
    sentence_hash = zlib.crc32(" ".join(words).encode())
    return [
        (
            choices[sentence_hash % len(choices)]
            if (choices := alternatives.get(word))
            else word
        )
        for word in words
    ]


def _swap_effects(
    stems: StemVocabulary, alternatives: dict[str, Sequence[str]], text: bytes
) -> Iterator[tuple]:
    """For each sentence with an identity term, yield the pairwise products of the feature deltas caused by a swap."""
    if alternatives.keys().isdisjoint(plain_words(text)):
        return
    for words in map(plain_words, _SENTENCE.findall(text)):
        if not alternatives.keys().isdisjoint(words):
            delta = Counter(dict(zip(*stems.features(set(words)))))
            delta.subtract(
                dict(
                    zip(*stems.features(set(swap_identity_terms(words, alternatives))))
                )
            )
            changed_indices = [index for index in delta if delta[index]]
            yield from (
                (a, b, delta[a] * delta[b])
                for a, b in product(changed_indices, changed_indices)
            )


def _example_features(
    stems: StemVocabulary, text: bytes, toxic: bool
) -> Iterator[tuple]:
    words = set(plain_words(text))
    yield toxic, _length_feature(words), *stems.features(words)


def _minimise_loss(
    stems: StemVocabulary, examples: pa.Table, effects: pa.Table, pairing_weight: float
) -> ToxicityModel:
    """Minimise log loss plus the pairing penalty with Adam. Stem weights stay non-negative so padding cannot mask abuse."""
    labels = examples["toxic"].to_numpy()
    lengths = examples["size"].to_numpy()
    example_ids = examples["numbers"].combine_chunks().value_parent_indices().to_numpy()
    indices, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("numbers", "values")
    )
    effect_rows, effect_cols, effect_values = (
        column.to_numpy() for column in effects.columns
    )

    params = np.zeros(len(stems.numbers) + 2)
    params[-1] = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    weights = params[:-2]
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        logits = (
            np.bincount(example_ids, weights[indices] * values, len(labels))
            + params[-2] * lengths
            + params[-1]
        )
        errors = _sigmoid(logits) - labels
        loss_grad = np.bincount(indices, errors[example_ids] * values, len(weights))
        pairing_grad = (
            2
            * pairing_weight
            * np.bincount(
                effect_rows, effect_values * weights[effect_cols], len(weights)
            )
        )
        length_and_bias_grad = [
            errors @ lengths + _SIZE_RIDGE * params[-2],
            errors.sum(),
        ]
        gradient = np.append(
            loss_grad + pairing_grad + _RIDGE * weights + _SPARSITY,
            length_and_bias_grad,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        params -= (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 0.1)
        )
        np.maximum(weights, 0, out=weights)
    active_stems = StemVocabulary(
        stem for stem, index in stems.numbers.items() if weights[index] > 0
    )
    return ToxicityModel(active_stems, weights[weights > 0], *params[-2:].tolist())


def fit_toxicity(
    labelled_df: DataFrame,
    pairing_weight: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 40_000,
    max_stems: int = 4_000,
) -> ToxicityModel:
    """Train a model on ``text`` and ``toxic`` (0 or 1) columns. A ``pairing_weight`` of 0 disables logit pairing.

    Training samples at most ``max_examples`` whole texts by hash and collects only their features, for at most
    ``max_stems`` stems, to the driver. Unlabelled rows are dropped and examples are deduplicated. With no examples,
    every text scores 0.5.
    """
    alternatives = {
        term: [other for other in group if other != term]
        for group in identity_terms
        for term in group
    }
    valid_df = labelled_df.select(
        to_utf8_bytes("text").alias("text"),
        F.col("toxic").cast("boolean").alias("toxic"),
    ).dropna()
    with scratch(labelled_df.sparkSession) as materialise:
        valid_df = materialise(valid_df.withColumn("draw", F.xxhash64("text", "toxic")))
        examples_df = repartition_if_small(
            materialise(
                _sample_examples(valid_df, max_examples).select("text", "toxic")
            )
        )
        counts_df = map_partitions(
            examples_df, _count_stems, "stem string, clean long, toxic long"
        )
        counts_df = counts_df.groupBy("stem").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
        stems = _select_toxic_stems(
            materialise(counts_df.filter(F.col("toxic") > 0)), max_stems
        )

        compute_effects = partial(_swap_effects, stems, alternatives)
        effects_df = map_rows(
            examples_df.select("text"), compute_effects, "a int, b int, effect double"
        )
        schema = "toxic boolean, size double, numbers array<int>, values array<double>"
        features = map_rows(
            examples_df, partial(_example_features, stems), schema
        ).toArrow()
        return _minimise_loss(
            stems,
            features,
            effects_df.groupBy("a", "b").sum("effect").toArrow(),
            pairing_weight,
        )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Null or empty text scores the model's base rate."""
    texts_df = repartition_if_small(select_id_and_bytes(docs_df))
    return map_rows(
        texts_df,
        lambda doc_id, text: [(doc_id, model.score(text))],
        "doc_id long, score double",
    )
