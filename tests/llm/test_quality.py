import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, random_words, text_of
from tests.support import to_dicts, index_by_key
from tillbook.llm import jobs
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.quality import assess_quality, fit_likelihood_ratio


def reference_metrics(text: str) -> dict:
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        " \n",
        "\r\n",
        "\x0b",
        " ",
        "😀 ",
        "#|",
        "A\t",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    text_at_repeat_threshold = text_of(
        random_words(1, 5), random_words(2, 40), random_words(1, 5)
    )
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *enumerate([*texts, text_at_repeat_threshold, "a " * 5, "a " * 6], 10),
        ],
    )
    actual = to_dicts(assess_quality(docs, fit_likelihood_ratio(docs, docs.limit(0))))
    assert len(actual) == docs.count()
    for row in actual:
        expected = reference_metrics(row["document"]["text"] or "")
        assert {name: row[name] for name in expected} == expected
        assert (row["kept"], row["score"], row["document"]["score"]) == (
            not row["base_failed"],
            0,
            "extra",
        )


def test_score_is_mean_log_ratio_of_smoothed_counts(spark):
    raw_df = create_documents_df(spark, [(1, "a a"), (2, "b b")])
    trusted_df = create_documents_df(spark, [(1, "a a")])
    scores = index_by_key(
        assess_quality(raw_df, fit_likelihood_ratio(raw_df, trusted_df, smoothing=1)),
        "doc_id",
        "score",
    )
    assert scores[1] == pytest.approx(
        (2 * math.log(3 / 2) + math.log(2 / 1.5)) / 3, abs=1e-4
    )
    assert scores[2] == pytest.approx(
        (2 * math.log(1 / 2) + math.log(1 / 1.5)) / 3, abs=1e-4
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = create_documents_df(spark, [])
    assert assess_quality(
        empty_df, fit_likelihood_ratio(empty_df, create_documents_df(spark, [(1, "a")]))
    ).isEmpty()


def test_drops_low_quality_and_keeps_clean_documents_without_python_udfs(
    spark, sample_dir
):
    quality_df = jobs.document_quality(spark, sample_dir)
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
    labelled_df = quality_df.where("NOT base_failed").join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.99
    assert retention_rates[0] < 0.1
