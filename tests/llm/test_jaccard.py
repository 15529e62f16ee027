import random
from itertools import combinations

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    random_words,
    text_of,
)
from tests.support import to_dicts, index_by_key
from tillbook.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    families,
    index,
    join,
    similar_groups,
    similar_pairs,
)


def brute_force_similar_pairs(
    texts: dict[int, str], similarity: Similarity
) -> dict[tuple[int, int], float]:
    def build_shingles(words):
        length = min(similarity.shingle_words, len(words))
        return {tuple(words[i : i + length]) for i in range(len(words) - length + 1)}

    shingles = {
        doc_id: build_shingles(text.lower().split())
        for doc_id, text in texts.items()
        if text.split()
    }
    sizes = {
        (a, b): (len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    }
    return {
        pair: intersection / union
        for pair, (intersection, union) in sizes.items()
        if 100 * intersection >= similarity.percent * union
    }


def make_chained_near_duplicates(seed: int, vocab_size: int) -> dict[int, str]:
    """Generate long chains of near duplicates by replacing, deleting or inserting words in earlier texts."""
    rng = random.Random(seed)
    texts = [
        random_words(seed + length, length, vocab_size)
        for length in (3, 9, 30, 50, 70, 120)
    ]
    while len(texts) < 250:
        words = list(rng.choice(texts))
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = random_words(
            rng.randrange(6), rng.randrange(3), vocab_size
        )
        texts.append(words)
    rng.shuffle(texts)
    return dict(enumerate(map(text_of, texts)))


@pytest.fixture
def tiny_tiles(monkeypatch):
    monkeypatch.setattr(families, "_PACK_WEIGHT", 600)
    monkeypatch.setattr(families, "_CROWDED_LIST", 12)
    monkeypatch.setattr(index, "_SEGMENT_ENTRIES", 4)


@pytest.fixture
def family_pairs(monkeypatch):
    """Record the number of candidate family pairs in each similarity join."""
    counts = []

    def count_and_verify(candidates_df, *args):
        counts.append(candidates_df.count())
        return families.verified_links(candidates_df, *args)

    monkeypatch.setattr(join, "verified_links", count_and_verify)
    return counts


@pytest.mark.parametrize(
    "similarity, vocabulary", [(Similarity(), 5000), (Similarity(60, 2), 12)]
)
def test_pairs_match_brute_force(spark, tiny_tiles, similarity, vocabulary):
    texts = make_chained_near_duplicates(1, vocabulary)
    membership_df, edges_df = similar_pairs(
        create_documents_df(spark, texts.items()), similarity
    )
    set_ids = index_by_key(membership_df, "doc_id", "set_id")
    actual = to_dicts(edges_df)
    expected = brute_force_similar_pairs(texts, similarity)
    assert all(
        set_ids[a] == set_ids[b] for (a, b), jaccard in expected.items() if jaccard == 1
    )
    expected_edges = {
        (a, b, jaccard)
        for (a, b), jaccard in expected.items()
        if (set_ids[a], set_ids[b]) == (a, b)
    }
    assert sorted(tuple(row.values()) for row in actual) == sorted(expected_edges)


def make_near_threshold_documents() -> dict[int, str]:
    """Generate variants of a base text with two or three substitutions each, excluding the base text itself.

    All variants are similar, but only a few pairs reach the similarity threshold.
    """
    rng = random.Random(3)
    base_words = random_words(3, 130)
    return {
        n: text_of(
            replace_words(
                base_words, *rng.sample(range(130), 3 - (n < 25)), mark=f"x{n}-"
            )
        )
        for n in range(150)
    }


@pytest.mark.parametrize(
    "texts", [make_chained_near_duplicates(2, 5000), make_near_threshold_documents()]
)
def test_groups_match_brute_force(spark, tiny_tiles, family_pairs, texts):
    expected = {doc_id: doc_id for doc_id in texts}
    for pair in brute_force_similar_pairs(texts, Similarity()):
        target_group, source_group = sorted(expected[node] for node in pair)
        expected = {
            doc_id: target_group if group == source_group else group
            for doc_id, group in expected.items()
        }
    assert (
        index_by_key(
            similar_groups(create_documents_df(spark, texts.items())),
            "doc_id",
            "component_id",
        )
        == expected
    )
    assert family_pairs[0] < 10 * len(texts)


def test_inclusive_threshold_and_ascii_only_case_folding_on_edge_case_rows(spark):
    eight_words = text_of(random_words(5, 8))
    rows = [
        (7, f"{LONG_TEXT} more"),
        (8, "A\tB"),
        (9, "É"),
        (10, "é"),
        (11, eight_words),
        (12, f"{eight_words} nine"),
    ]
    actual = index_by_key(
        similar_groups(create_documents_df(spark, EDGE_CASE_ROWS + rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    root_shingle_counts = {1: 0, 2: 0, 3: 0, 4: 59_996, 5: 1, 6: 1, 9: 1, 10: 1, 11: 4}
    duplicates = {7: (59_997, 4), 8: (1, 5), 12: (5, 11)}
    assert (
        actual
        == {
            doc_id: (n_shingles, doc_id)
            for doc_id, n_shingles in root_shingle_counts.items()
        }
        | duplicates
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark, family_pairs):
    base_words = random_words(3, 120)
    rows = [
        (doc_id, text_of(replace_words(base_words, doc_id % 120, mark=f"x{doc_id}-")))
        for doc_id in range(2000)
    ]
    docs = create_documents_df(spark, [*rows, (5000, text_of(base_words[:70]))])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert index_by_key(deduped_df, "doc_id", "family") == {0: "extra", 5000: "extra"}
    assert family_pairs[0] < len(rows)


def test_skips_rest_of_block_once_an_entry_fails_positional_filter():
    postings = [
        (100, 11, 2),
        (100, 12, 3),
        (100, 0, 1),
        (79, 0, 4),
        (80, 0, 5),
        (101, 0, 6),
    ]
    assert sorted(index.scan_posting_list(Similarity(), [(100, 0, 9)], postings)) == [
        (1, 9),
        (2, 9),
        (5, 9),
    ]


def test_empty_input_returns_no_groups(spark):
    assert similar_groups(create_documents_df(spark, [])).isEmpty()
