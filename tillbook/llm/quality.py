"""Quality filtering by repetition rules and a hashed n-gram likelihood ratio (Xie et al., NeurIPS 2023).

A multinomial over hashed unigrams and bigrams is fitted to each of the trusted and raw corpora. A document's score is
the mean log ratio of trusted to raw probability over its n-grams: about 0 for typical text, and well below 0 for text
whose n-grams are underrepresented in trusted sources. Scoring uses only built-in Spark expressions and requires no
shuffle.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    alias_columns,
    null_to_empty,
    null_to_zero,
    make_struct,
    evaluate_once,
)
from tillbook.llm.corpus import split_words
from tillbook.operators.rows import with_columns_evaluated_once, repartition_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MIN_SCORE = -0.2
_SYMBOL = r"[#*$%&|<>]"
_WORD_OR_PUNCTUATION = r"[^\s\p{Punct}]+|\p{Punct}+"
# Store log ratios as fixed-point integers so that sums are exact regardless of order.
_FIXED_POINT_SCALE = 10_000


def _ngram_buckets(text: Column | str, num_buckets: int) -> Column:
    """Return the hash bucket of every unigram and bigram in the text."""
    tokens = F.regexp_extract_all(null_to_empty(text), F.lit(_WORD_OR_PUNCTUATION), 0)

    def assign_buckets(hashes: Column) -> Column:
        next_hashes = F.slice(hashes, 2, F.size(hashes))
        bigram_buckets = F.transform(
            next_hashes,
            lambda next_hash, i: F.pmod(F.hash(hashes[i], next_hash), num_buckets),
        )
        return F.concat(
            F.transform(hashes, lambda token_hash: F.pmod(token_hash, num_buckets)),
            bigram_buckets,
        )

    return evaluate_once(
        F.transform(tokens, lambda token: F.hash(token)), assign_buckets
    )


@dataclass(frozen=True)
class LikelihoodRatio:
    """Fixed-point log ratios of trusted to raw probability, one per hash bucket."""

    log_ratios: list[int]

    def score(self, text: Column | str) -> Column:
        """Return the mean log ratio of the text's n-grams, or 0 if it has none."""
        weights = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<int>")

        def compute_mean(buckets: Column) -> Column:
            total = F.aggregate(
                buckets,
                F.lit(0).cast("long"),
                lambda acc, bucket: acc + weights[bucket],
            )
            return total / F.greatest(F.size(buckets), F.lit(1)) / _FIXED_POINT_SCALE

        return evaluate_once(_ngram_buckets(text, len(self.log_ratios)), compute_mean)


def fit_likelihood_ratio(
    raw: DataFrame,
    trusted: DataFrame,
    num_buckets: int = 1 << 15,
    smoothing: float = 10.0,
) -> LikelihoodRatio:
    """Fit the model from the n-gram counts of the ``text`` column in both DataFrames.

    Duplicate rows are counted, and one row per bucket is collected to the driver. Raw counts are scaled to the
    trusted total, and ``smoothing`` is added to both counts to downweight rare buckets. If either DataFrame has no
    text, all ratios are 1 and the score rejects nothing.
    """

    def explode_ngrams(docs: DataFrame, is_trusted: bool) -> DataFrame:
        bucket = F.explode(_ngram_buckets("text", num_buckets)).alias("bucket")
        return repartition_if_small(docs.select("text")).select(
            bucket, F.lit(is_trusted).alias("is_trusted")
        )

    agg_exprs = alias_columns(
        trusted=F.count_if("is_trusted"), raw=F.count_if(~F.col("is_trusted"))
    )
    counts = (
        explode_ngrams(raw, False)
        .union(explode_ngrams(trusted, True))
        .groupBy("bucket")
        .agg(*agg_exprs)
        .collect()
    )
    trusted_total = sum(row.trusted for row in counts)
    raw_total = sum(row.raw for row in counts)
    log_ratios = [0] * num_buckets
    for row in counts if raw_total else ():
        ratio = (row.trusted + smoothing) / (
            row.raw * trusted_total / raw_total + smoothing
        )
        log_ratios[row.bucket] = round(_FIXED_POINT_SCALE * math.log(ratio))
    return LikelihoodRatio(log_ratios)


def _duplicate_positions(window_hashes: Column) -> Column:
    """Return the sorted positions of all values that occur more than once."""

    def filter_duplicates(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: entry.key.isin(
                F.get(entries, i - 1).key, F.get(entries, i + 1).key
            ),
        )

    indexed = F.transform(window_hashes, lambda key, i: make_struct(key=key, start=i))
    return F.sort_array(
        evaluate_once(F.sort_array(indexed), filter_duplicates)["start"]
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text."""

    def hash_windows(hashes: Column) -> Column:
        last_hashes = F.slice(hashes, REPEAT_WINDOW, F.size(hashes))
        offsets = range(REPEAT_WINDOW - 1)
        return F.transform(
            last_hashes,
            lambda last, i: F.xxhash64(
                *(hashes[i + offset] for offset in offsets), last
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(window_hashes: Column) -> Column:
        has_repeats = F.size(F.array_distinct(window_hashes)) < F.size(window_hashes)
        return null_to_zero(
            F.when(
                has_repeats,
                evaluate_once(_duplicate_positions(window_hashes), count_covered_words),
            )
        )

    return evaluate_once(
        evaluate_once(F.transform(words, lambda word: F.xxhash64(word)), hash_windows),
        count_repeats,
    )


def _compute_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": evaluate_once(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return evaluate_once(split_words(text), build_metrics)


def assess_quality(
    docs: DataFrame, model: LikelihoodRatio, min_score: float = MIN_SCORE
) -> DataFrame:
    """Compute quality metrics and filter flags for every row.

    Words are delimited by ASCII whitespace, and null text has no words.

    Returns ``doc_id``; ``n_words``; ``word_chars``, the number of code points in words; ``n_symbols``;
    ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``, words in repeated five-word
    windows; ``base_failed``, true if there are too few words or too many repeated words; ``kept``, true if the base
    rules pass and ``score`` is at least ``min_score``; and the input row as the ``document`` struct.
    """
    df = repartition_if_small(docs).select(
        "doc_id", null_to_empty("text").alias("text"), F.struct("*").alias("document")
    )
    df = with_columns_evaluated_once(
        df, measures=_compute_metrics(F.col("text")), score=model.score("text")
    )
    n_words = F.col("measures.n_words")
    n_repeat_words = F.col("measures.n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    passed = ~base_failed & (F.col("score") >= min_score)
    return df.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "score",
        "document",
    )
