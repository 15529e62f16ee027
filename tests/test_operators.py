"""Test the generic operators against brute-force results, covering skewed keys, ties and nulls."""

import random
from datetime import date
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, index_by_key
from tillbook.operators.components import connected_components
from tillbook.operators.filling import fill_missing_days, zero_fill_with_total
from tillbook.operators.merging import earliest_per_key, latest_per_key, update
from tillbook.operators.ranking import (
    with_row_number,
    rank_descending,
    with_exclusive_cumsum,
)
from tillbook.operators.similarity import find_connecting_pairs, find_similar_pairs


@pytest.fixture
def many_slices(settings):
    """Disable AQE partition coalescing so small inputs span multiple partitions, as large inputs would."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_latest_and_earliest_per_key_preserve_entire_rows(spark):
    df = spark.createDataFrame(
        [("a", 1, "z"), ("a", 2, None), (None, 1, "n")],
        "key string, at int, value string",
    )
    latest_df = latest_per_key(df, ["key"], ["at"], F.count("*").alias("versions"))
    assert index_by_key(latest_df, "key", "value", "versions") == {
        "a": (None, 2),
        None: ("n", 1),
    }
    assert index_by_key(earliest_per_key(df, ["key"], ["at"]), "key", "value") == {
        "a": "z",
        None: "n",
    }


def test_update_applies_to_all_matching_rows_and_writes_nulls(spark):
    target_df = spark.createDataFrame(
        [(1, "a", 10), (2, "a", 20), (3, "b", 30)], "id int, key string, value int"
    )
    updates_df = spark.createDataFrame([("a", None), ("c", 5)], "key string, value int")
    expected = {1: (None, "updated"), 2: (None, "updated"), 3: (30, "kept")}
    assert (
        index_by_key(update(target_df, updates_df, ["key"]), "id", "value", "action")
        == expected
    )


@pytest.mark.usefixtures("many_slices")
def test_row_numbers_continue_across_partitions_of_skewed_group(spark):
    rng = random.Random(2)
    groups = {
        row_id: rng.choice(["hot"] * 5 + [None, None, f"g{row_id % 9}"])
        for row_id in range(400)
    }
    df = spark.createDataFrame(list(groups.items()), "id int, team string")
    expected = {
        row_id: sum(
            groups[other] == groups[row_id] for other in groups if other >= row_id
        )
        for row_id in groups
    }
    assert (
        index_by_key(
            with_row_number(df, [F.desc("id")], "number", within="team"), "id", "number"
        )
        == expected
    )


@pytest.mark.usefixtures("many_slices")
def test_cumulative_sum_continues_across_partitions(spark):
    cumsum_df = with_exclusive_cumsum(
        spark.range(100).withColumn("weight", F.col("id") % 4),
        ["id"],
        "weight",
        "before",
    )
    assert index_by_key(cumsum_df, "id", "before") == dict(
        enumerate(accumulate((i % 4 for i in range(99)), initial=0))
    )


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("slices", [1, 5])
def test_ties_share_rank_and_nulls_are_unranked(spark, slices):
    rng = random.Random(3)
    scores = {row_id: rng.choice([7, rng.randrange(-20, 20)]) for row_id in range(200)}
    df = spark.createDataFrame(
        [*scores.items(), (-1, None)], "id int, score bigint"
    ).repartition(slices)
    expected = {
        row_id: 1 + sum(other > score for other in scores.values())
        for row_id, score in scores.items()
    }
    assert index_by_key(rank_descending(df, "score", "rank"), "id", "rank") == {
        **expected,
        -1: None,
    }


def test_zero_fills_missing_keys_and_adds_total(spark):
    sums_df = spark.createDataFrame([("a", 2), ("b", 3)], "key string, amount bigint")
    assert index_by_key(
        zero_fill_with_total(sums_df, "key", ["a", "b", "c"]), "key", "amount"
    ) == {"a": 2, "b": 3, "c": 0, "total": 5}


def test_fills_missing_days_within_each_group(spark):
    rows = [
        ("a", date(2024, 2, 28), 1),
        ("a", date(2024, 3, 1), 2),
        ("b", date(2024, 5, 5), 3),
    ]
    filled_df = fill_missing_days(
        spark.createDataFrame(rows, "key string, day date, amount bigint"),
        "day",
        ["key"],
    )
    assert sorted(to_multiset(filled_df).elements()) == sorted(
        [*rows, ("a", date(2024, 2, 29), 0)]
    )


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("bucket_limit", [1, 64])
def test_similar_pairs_match_brute_force(spark, bucket_limit):
    rng = random.Random(4)

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "a", "é", "🍔"])
                + text[position + rng.randrange(2) :]
            )
        return text

    short_texts = {
        "".join(letters) for size in range(5) for letters in product("ab", repeat=size)
    }
    dishes = [
        "taco",
        "fish taco",
        *(f"{prefix} chicken burger with fries" for prefix in ("hot", "big", "smoky")),
    ]
    texts = sorted(
        short_texts | {apply_random_edits(dish) for dish in dishes for _ in range(40)}
    )
    pairs_df = find_similar_pairs(
        spark.createDataFrame([(text,) for text in texts], "name string"),
        "name",
        bucket_limit,
    )
    actual = sorted(
        (*sorted((a, b)), distance)
        for a, b, distance in to_multiset(pairs_df).elements()
    )
    assert actual == [
        (a, b, distance)
        for a, b in combinations(texts, 2)
        if (distance := edit_distance(a, b)) <= 2
    ]


def test_connecting_pairs_yield_same_components_as_all_similar_pairs(spark):
    rng = random.Random(5)
    texts = {
        prefix + "".join(rng.choices("abcdefgh", k=rng.randrange(2, 5)))
        for prefix in ("", "soup ") * 60
    }
    df = spark.createDataFrame([(text,) for text in texts], "name string")

    def find_components(pairs) -> set[frozenset]:
        components = {text: frozenset([text]) for text in texts}
        for a, b in pairs:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
        return set(components.values())

    similar_pairs = (
        pair for pair in combinations(texts, 2) if edit_distance(*pair) <= 2
    )
    assert find_components(
        to_multiset(find_connecting_pairs(df, "name", bucket_limit=1).drop("distance"))
    ) == find_components(similar_pairs)


def test_mutually_similar_names_form_one_component_with_few_edges(spark):
    texts = [(chr(0x4E00 + i // 70) + chr(0x5E00 + i % 70),) for i in range(5000)]
    edges_df = find_connecting_pairs(
        spark.createDataFrame(texts, "name string"), "name"
    ).checkpoint()
    assert edges_df.count() < 20 * len(texts)
    assert list(
        to_multiset(connected_components(edges_df).select("component")).values()
    ) == [5000]


def test_connected_components_handles_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(1000, leaf) for leaf in range(1001, 1100)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (2000, 2001), (2001, 2000), (3000, 3000)], "a int, b int"
    )
    members = {}
    for node, component in index_by_key(
        connected_components(edges_df), "node", "component"
    ).items():
        members.setdefault(component, set()).add(node)
    assert sorted(members.values(), key=min) == [
        set(range(151)),
        set(range(1000, 1100)),
        {2000, 2001},
        {3000},
    ]
    assert all(component in nodes for component, nodes in members.items())
