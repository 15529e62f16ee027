import random
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    create_df,
    random_words,
    text_of,
)
from tests.support import to_dicts, index_by_key
from tillbook.llm import tasks
from tillbook.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)


def create_benchmark_df(spark, rows):
    return create_df(spark, list(rows), item_id=pa.int64(), text=pa.string())


def test_flags_overlaps_with_any_two_substitutions_but_not_three(spark):
    item = random_words(1, 13)
    substitutions = [
        positions for count in (2, 3) for positions in combinations(range(13), count)
    ]
    docs = create_documents_df(
        spark,
        (
            (doc_id, text_of(["a"], replace_words(item, *positions), ["b"]))
            for doc_id, positions in enumerate(substitutions)
        ),
    )
    flags = index_by_key(
        flag_contaminated(docs, create_benchmark_df(spark, [(1, text_of(item))])),
        "doc_id",
        "contaminated",
    )
    assert flags == {
        doc_id: len(positions) == 2 for doc_id, positions in enumerate(substitutions)
    }


def test_overlapping_pairs_match_brute_force(spark):
    rng = random.Random(1)
    texts, items = (
        {i: random_words(rng.random(), length, 2) for i in range(25)}
        for length in (20, 16)
    )

    def has_overlap(doc_words, item_words):
        ngrams = (
            [words[i : i + 13] for i in range(len(words) - 12)]
            for words in (doc_words, item_words)
        )
        doc_ngrams, item_ngrams = ngrams
        return any(
            sum(a != b for a, b in zip(doc_ngram, item_ngram)) <= 2
            for doc_ngram in doc_ngrams
            for item_ngram in item_ngrams
        )

    expected = {
        (doc_id, item_id)
        for doc_id in texts
        for item_id in items
        if has_overlap(texts[doc_id], items[item_id])
    }
    docs = create_documents_df(spark, zip(texts, map(text_of, texts.values())))
    actual = to_dicts(
        find_overlaps(
            docs, create_benchmark_df(spark, zip(items, map(text_of, items.values())))
        )
    )
    assert {(row["doc_id"], row["item_id"]) for row in actual} == expected
    assert 0 < len(expected) < 25 * 25


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item = random_words(2, 40)
    text = (
        text_of(random_words(3, 7))
        + ". "
        + ", ".join(replace_words(item, 15, 25)[10:35]).upper()
        + "! "
        + text_of(random_words(4, 9))
    )
    actual = to_dicts(
        find_overlaps(
            create_documents_df(spark, [(1, text)]),
            create_benchmark_df(spark, [(9, text_of(item))] * 2),
        )
    )
    assert actual == [
        {
            "doc_id": 1,
            "item_id": 9,
            "start": 7,
            "item_start": 10,
            "length": 25,
            "substitutions": 2,
        }
    ]


def test_document_containing_full_benchmark_is_not_read_once_per_item(
    spark, monkeypatch
):
    items = [random_words(seed, 20) for seed in range(300)]
    benchmark_text = text_of(*items)
    decode_rows = tasks._rows
    read_count = spark.sparkContext.accumulator(0)

    def decode_and_count_reads(batches):
        for row in decode_rows(batches):
            read_count.add(
                sum(
                    isinstance(value, bytes) and len(value) == len(benchmark_text)
                    for value in row
                )
            )
            yield row

    monkeypatch.setattr(tasks, "_rows", decode_and_count_reads)
    overlaps_df = find_overlaps(
        create_documents_df(spark, [(1, benchmark_text)]),
        create_benchmark_df(spark, enumerate(map(text_of, items))),
    )
    assert index_by_key(overlaps_df, "item_id", "start", "length") == {
        item_id: (20 * item_id, 20) for item_id in range(300)
    }
    assert read_count.value == 2


def test_short_items_require_full_match_and_edge_case_rows_are_handled(spark):
    short_item = random_words(5, 8)
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, text_of(short_item)),
            (2, "a b"),
            (3, None),
            (4, ""),
            (None, LONG_TEXT[-200:]),
        ],
    )
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, text_of(["so"], short_item)),
            (8, text_of(replace_words(short_item, 0))),
        ],
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert set(index_by_key(clean_df, "doc_id", "text")) == set(EDGE_CASE_DOCUMENTS) - {
        4
    } | {8}


def test_handles_empty_tables(spark):
    assert flag_contaminated(
        create_documents_df(spark, []),
        create_benchmark_df(spark, [(1, text_of(random_words(1, 20)))]),
    ).isEmpty()
    assert to_dicts(
        flag_contaminated(
            create_documents_df(spark, [(1, "a")]), create_benchmark_df(spark, [])
        )
    ) == [{"doc_id": 1, "contaminated": False, "n_items": 0, "longest_overlap": 0}]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("1111111",))
