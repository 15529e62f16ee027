import random

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    text_of,
)
from tests.support import to_dicts, index_by_key
from tillbook.llm import corpus, substrings
from tillbook.llm.substrings import level_lengths, remove_repeats


def reference_remove_repeats(
    texts: dict[int, str], window: int
) -> dict[int, list[str]]:
    seen_ngrams, remaining_words = set(), {}
    for doc_id in sorted(texts):
        words = texts[doc_id].split()
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for offset in range(window)
        }
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
        seen_ngrams.update(ngrams)
    return remaining_words


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(50, 13) == [13, 25, 50]
    assert level_lengths(9, 1) == [1, 2, 3, 5, 9]
    assert level_lengths(2, 13) == [1, 2]


@pytest.mark.parametrize(
    "window, seed_length, vocabulary", [(50, 13, 5000), (11, 2, 2)]
)
def test_remove_repeats_matches_brute_force(spark, window, seed_length, vocabulary):
    rng = random.Random(window)
    source_words = random_words(0, 1500, vocabulary)

    def sample_passage():
        start = rng.randrange(len(source_words))
        return source_words[start : start + window + rng.randrange(-3, 12)]

    texts = {
        doc_id: text_of(
            sample_passage(),
            random_words(doc_id, doc_id % 3, vocabulary),
            sample_passage(),
        )
        for doc_id in range(-20, 130)
    }
    texts |= {
        200: texts[7],
        201: texts[7],
        -30: texts[9],
        202: "w0 " * 3 * window,
        203: "w0 " * window,
    }
    actual = to_dicts(
        remove_repeats(create_documents_df(spark, texts.items()), window, seed_length)
    )
    expected = reference_remove_repeats(texts, window)
    assert {
        row["doc_id"]: row["document"]["text"].split() for row in actual
    } == expected
    assert all(
        row["n_words"] - row["n_removed"] == len(expected[row["doc_id"]])
        for row in actual
    )
    assert any(0 < row["n_removed"] < row["n_words"] for row in actual)


def test_removes_only_full_windows_seen_in_earlier_documents_and_preserves_whitespace(
    spark,
):
    shared_words = random_words(1, 50)
    unshared_words = random_words(2, 50)
    texts = {
        1: text_of(shared_words),
        2: "Title\n\n" + "\t".join(shared_words) + " last\nline",
        3: text_of(shared_words[:49], ["other"]),
        4: text_of(unshared_words, unshared_words),
        5: text_of(shared_words).upper(),
    }
    actual = index_by_key(
        remove_repeats(create_documents_df(spark, texts.items())),
        "doc_id",
        "spans",
        "document",
    )
    assert {
        doc_id: document["text"] for doc_id, (_, document) in actual.items()
    } == texts | {2: "Title\n\nlast\nline"}
    assert actual[2][0] == [{"begin": 1, "end": 51}]
    assert actual[2][1]["spans"] == "extra"


def test_long_duplicate_span_does_not_explode_to_one_row_per_word(spark, monkeypatch):
    shared_words = random_words(1, 5000)
    original_unnest = substrings.unnest
    level_row_counts = []

    def unnest_spy(probes_df):
        level_row_counts.append(original_unnest(probes_df).count())
        return original_unnest(probes_df)

    monkeypatch.setattr(substrings, "unnest", unnest_spy)
    docs_df = create_documents_df(
        spark,
        [(doc_id, text_of([f"title{doc_id}"], shared_words)) for doc_id in range(3)],
    )
    assert index_by_key(remove_repeats(docs_df), "doc_id", "n_removed") == {
        0: 0,
        1: 5000,
        2: 5000,
    }
    assert sum(level_row_counts) < 1500


@pytest.mark.parametrize(
    "select, words", [("split_by_ids", 100), ("sieve_by_ids", 100), ("sieve_by_ids", 2)]
)
def test_id_filter_avoids_shuffle_with_auto_broadcast_disabled(
    spark, settings, monkeypatch, capsys, select, words
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(corpus, "_BROADCAST_WORDS", words)
    docs_df = spark.range(-500, 500).selectExpr("id AS doc_id", "'text' AS text")
    split_dfs = getattr(corpus, select)(docs_df, docs_df.filter("doc_id % 50 = 0"))
    for df in split_dfs:
        df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    matched_ids, unmatched_ids = (
        set(index_by_key(df, "doc_id", "text")) for df in split_dfs
    )
    requested_ids = set(range(-500, 500, 50))
    assert matched_ids > requested_ids if words == 2 else matched_ids == requested_ids
    assert unmatched_ids == set(range(-500, 500)) - matched_ids


def test_id_filter_false_positives_are_unchanged(spark, monkeypatch):
    monkeypatch.setattr(corpus, "_BROADCAST_WORDS", 1)
    duplicate_docs = dict.fromkeys(range(1000, 9000, 100), text_of(random_words(1, 60)))
    unique_docs = {
        doc_id: f"  own {doc_id}" if doc_id % 2 else None for doc_id in range(40)
    }
    actual = index_by_key(
        remove_repeats(
            create_documents_df(spark, (duplicate_docs | unique_docs).items())
        ),
        "doc_id",
        "n_removed",
        "document",
    )
    expected = dict.fromkeys(duplicate_docs, (60, "")) | {
        doc_id: (0, text)
        for doc_id, text in (unique_docs | {1000: duplicate_docs[1000]}).items()
    }
    assert {
        doc_id: (n_removed, document["text"])
        for doc_id, (n_removed, document) in actual.items()
    } == expected


def test_edge_case_rows(spark):
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, (7, f"new {LONG_TEXT}")])
    actual = index_by_key(remove_repeats(docs_df), "doc_id", "n_words", "n_removed")
    assert actual == {
        doc_id: (len(text.split()), 0) for doc_id, text in EDGE_CASE_DOCUMENTS.items()
    } | {7: (60_001, 60_000)}


def test_empty_input(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()
