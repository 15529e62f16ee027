"""Test approximate aggregations against exact results, and models against their baselines."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests import builders as b
from tests.support import to_dicts, query_duckdb, index_by_key
from tillbook.plans import insights
from tillbook.sources.warehouse import read_table

DATA_DIR_FIXTURES = ["large_sample_dir", "odd_dir", "long_tail_dir"]
SITE_SALES = (
    "pos_orders o JOIN pos_locations l USING (location_id) WHERE status = 'completed'"
)


def query_exact_results(data_dir, query):
    """Run the query in DuckDB and map each row's first two columns to its remaining columns."""
    rows = [tuple(row.values()) for row in query_duckdb(data_dir, query).to_pylist()]
    return {row[:2]: row[2:] for row in rows}


def collect_estimates(df):
    return {tuple(row[:2]): tuple(row[2:]) for row in df.collect()}


@pytest.fixture(scope="module")
def long_tail_dir(tables):
    """One site with too many orders and items for sketches to be exact, and item frequencies above and below 1%."""
    top_counts = {"Hot": 20_000, "On the edge": 600, "Just under": 470}
    names = [
        *Counter(top_counts).elements(),
        *(f"Rare {i}" for i in range(60_000 - sum(top_counts.values()))),
    ]
    random.Random(5).shuffle(names)
    return tables(
        pos_locations=[b.location("at-toast")],
        pos_orders=[b.order(f"o{i}", total=i**2 % 100_003) for i in range(30_000)],
        pos_order_items=[b.line(f"o{i // 2}", name) for i, name in enumerate(names)],
    )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_quantile_rank_error_is_within_half_a_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = f"SELECT name, o.source_name, list_sort(list(total_amount)) FROM {SITE_SALES} GROUP BY ALL"
    exact = query_exact_results(data_dir, query)
    approx = collect_estimates(insights.approx_order_value_quantiles(spark, data_dir))
    assert approx.keys() == exact.keys()
    for key, (count, *estimates) in approx.items():
        (amounts,) = exact[key]
        assert count == len(amounts)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in amounts[min_rank - 1 : max_rank]


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_category_reach_is_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = query_exact_results(
        data_dir,
        """SELECT category, period, count(*), count(DISTINCT order_id), count(DISTINCT nullif(item_name, ''))
        FROM (SELECT *, unnest([strftime(created_at, '%Y-%m'), 'all']) AS period
              FROM pos_order_items JOIN pos_orders USING (order_id) WHERE status = 'completed') GROUP BY ALL""",
    )
    approx = collect_estimates(insights.approx_category_reach(spark, data_dir))
    assert approx.keys() == exact.keys()
    for key, (line_count, *distinct_counts) in exact.items():
        assert approx[key] == (
            line_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )


@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_best_sellers_include_all_heavy_hitters(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = query_exact_results(
        data_dir,
        """SELECT source_name, item_name, sum(count(*)) OVER (PARTITION BY source_name)::BIGINT, count(*)
        FROM pos_order_items WHERE item_name <> '' GROUP BY 1, 2""",
    )
    approx = collect_estimates(insights.approx_best_sellers(spark, data_dir))
    assert (
        approx.keys()
        >= {
            key
            for key, (total, line_count) in exact.items()
            if line_count >= 0.01 * total
        }
        != set()
    )
    for key, estimate in approx.items():
        total, line_count = exact[key]
        assert line_count >= 0.008 * total
        assert estimate == (total, pytest.approx(line_count, abs=0.002 * total))


def test_frequent_item_sets_match_brute_force(spark, tables):
    baskets = [*["abcdef"] * 3, "aab", "abx", "bx", "x", "ghijklmnopqrstuvwx", "xb"]
    orders = [b.order(f"o{i}") for i in range(len(baskets))]
    lines = [
        b.line(f"o{i}", name)
        for i, basket in enumerate(baskets)
        for name in ["", *basket]
    ]
    itemsets = (
        items
        for basket in baskets
        for size in range(2, 8)
        for items in combinations(sorted(set(basket)), size)
    )
    result_df = insights.frequent_item_sets(
        spark, tables(pos_orders=orders, pos_order_items=lines), min_baskets=3
    )
    actual = {
        tuple(row["item_names"]): (row["basket_count"], row["support"])
        for row in to_dicts(result_df)
    }
    assert actual == {
        names: (count, count / len(baskets))
        for names, count in Counter(itemsets).items()
        if count >= 3
    }


def test_forecast_outperforms_seasonal_naive_and_constant_baselines(
    spark, large_sample_dir, tmp_path
):
    daily_pdf = insights.forecast_daily_revenue(
        spark, large_sample_dir, str(tmp_path)
    ).toPandas()
    predictions = (
        daily_pdf.forecast_revenue,
        daily_pdf.baseline_revenue,
        daily_pdf.actual_revenue.median(),
    )
    error, baseline_error, constant_error = (
        (pred - daily_pdf.actual_revenue).abs().sum() for pred in predictions
    )
    assert error <= 0.9 * baseline_error
    assert error < constant_error
    assert (
        np.isfinite(daily_pdf.forecast_revenue).all()
        and (daily_pdf.forecast_revenue >= 0).all()
    )
    assert set(daily_pdf.groupby("location_name").size()) == {7}
    (report,) = to_dicts(read_table(spark, str(tmp_path), "forecast_errors"))
    assert (report["forecast_error"], report["baseline_error"]) == (
        pytest.approx(error),
        baseline_error,
    )


def test_forecast_trains_on_full_order_history(spark, tables):
    recent = [
        b.order(f"o{day}", created_at=b.hours_from_noon(24 * day))
        for day in range(-100, 6)
    ]
    without_old, with_old = (
        collect_estimates(
            insights.forecast_daily_revenue(
                spark,
                tables(pos_locations=b.ONE_LOCATION_PER_SOURCE, pos_orders=orders),
            )
        )
        for orders in (
            recent,
            [
                *recent,
                b.order("old", total=50_000, created_at=b.hours_from_noon(-2400)),
            ],
        )
    )
    assert with_old != without_old


def test_forecast_does_not_leak_future_data(spark, tables):
    locations = [
        b.location("at-toast"),
        b.location("late", name="Opens later"),
        b.location("refunds", name="Refunds"),
    ]
    history = [
        b.order(f"o{day}", total=1000 + day, created_at=b.hours_from_noon(24 * day))
        for day in range(-20, 6)
    ]
    history.append(b.order("refund", "refunds", -900))
    future = [
        b.order(key, key, 10**6, created_at=b.utc_datetime("2025-01-08T00:00"))
        for key in ("at-toast", "late")
    ]
    without_future, with_future = (
        collect_estimates(
            insights.forecast_daily_revenue(
                spark, tables(pos_locations=locations, pos_orders=orders)
            )
        )
        for orders in (history, history + future)
    )
    assert {key: row[1:] for key, row in with_future.items()} == {
        key: row[1:] for key, row in without_future.items()
    }
    assert with_future["Downtown", b.utc_datetime("2025-01-08").date()][:2] == (
        10**6,
        999,
    )
    assert {
        row[2] for (site, _), row in without_future.items() if site == "Refunds"
    } == {0.0}


def test_clusters_explain_most_variance_between_sites(
    spark, large_sample_dir, tmp_path
):
    counts = query_exact_results(
        large_sample_dir,
        f"""SELECT name, hour(timezone(if(timezone IN (SELECT name FROM pg_timezone_names()), timezone, 'UTC'),
                                       o.created_at)), count(*) FROM {SITE_SALES} GROUP BY 1, 2""",
    )
    sites = to_dicts(
        insights.cluster_sites_by_hours(spark, large_sample_dir, str(tmp_path))
    )
    hourly = np.array(
        [
            [counts.get((site["location_name"], hour), (0,))[0] for hour in range(24)]
            for site in sites
        ]
    )
    assert [(site["order_count"], site["busiest_hour"]) for site in sites] == list(
        zip(hourly.sum(1), hourly.argmax(1))
    )

    def compute_sse(profiles):
        return ((profiles - profiles.mean(0)) ** 2).sum()

    profiles = hourly / hourly.sum(1, keepdims=True)
    labels = np.array([site["cluster_id"] for site in sites])
    assert set(labels) == {0, 1, 2, 3}
    assert (
        sum(compute_sse(profiles[labels == cluster_id]) for cluster_id in range(4))
        <= compute_sse(profiles) / 2
    )
    assert index_by_key(
        read_table(spark, str(tmp_path), "site_clusters"), "cluster_id", "site_count"
    ) == Counter(labels)


def test_single_site_forms_one_cluster(spark, tables):
    data_dir = tables(
        pos_locations=[b.location("at-toast")], pos_orders=[b.order("o1")]
    )
    clusters_df = insights.cluster_sites_by_hours(spark, data_dir)
    assert index_by_key(clusters_df, "location_name", "busiest_hour", "cluster_id") == {
        "Downtown": (6, 0)
    }
