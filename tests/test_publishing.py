"""Test chart documents, per-account exports and persistent views."""

import csv
import json
from pathlib import Path

import pytest

from tests import builders as b
from tests.support import to_multiset, to_dicts, index_by_key
from tillbook.plans.assistant import promote_metadata_fields
from tillbook.plans.charts import chart_documents
from tillbook.plans.charts.building import build_documents
from tillbook.plans.charts.documents import CHART_TYPES, validate_charts
from tillbook.plans.gold import export_owner_sales, gold_orders, publish_lasting_views
from tillbook.plans.gold.lasting import register_published_views
from tillbook.sources.warehouse import read_table

AXES = {"xAxis": "id", "yAxis": "id"}


def test_dashboard_writes_valid_document_for_each_chart_type(spark, tables, tmp_path):
    locations = [
        b.location("one", name='Élan, "data":['),
        b.location("two", name="Zed"),
    ]
    orders = [
        b.order("a", "one", 1000, created_at=b.hours_from_noon(-168)),
        b.order("b", "one", 1550),
        b.order("c", "two", 1),
    ]
    points_df = chart_documents(
        spark, tables(pos_locations=locations, pos_orders=orders), str(tmp_path)
    )
    actual = {
        tuple(row.values())[:3]: (str(row["dollars"]), row["change"])
        for row in to_dicts(points_df)
    }
    for chart_type in ("bar", "bar-horizontal", "bar-grouped"):
        assert [actual[chart_type, "", position][0] for position in (1, 2)] == [
            "0.01",
            "25.50",
        ]
    assert [actual["line", "", position][0] for position in (1, 2, 7)] == [
        "0.00",
        "15.51",
        "0.00",
    ]
    other_keys = ("table", "", 1), ("pie", "", 1), ("line-multi", "A1", 8)
    assert [actual[key][0] for key in other_keys] == ["25.50", "25.51", "15.51"]
    assert (actual["card", locations[0]["name"], 1], actual["card", "Zed", 1]) == (
        ("15.50", 55),
        ("0.01", None),
    )
    assert "change" not in json.loads(
        points_df.filter("subject = 'Zed'").first().settings
    )
    documents_df = read_table(spark, str(tmp_path), "chart_documents")
    messages_df = documents_df.selectExpr(
        "'' AS message_id", """'{"chart":' || document || '}' AS metadata"""
    )
    assert set(to_multiset(validate_charts(messages_df)["chart_type", "verdict"])) == {
        (chart_type, "ok") for chart_type in CHART_TYPES
    }


def test_pagination_preserves_order_and_handles_empty_results(spark):
    def get_paginated_ids(row_count: int) -> list[list[int]]:
        documents_df = build_documents(
            spark.range(row_count), "bar", "Ids", AXES, page_points=5
        ).orderBy("page")
        return [
            [point["id"] for point in json.loads(row["document"])["data"]]
            for row in to_dicts(documents_df)
        ]

    assert get_paginated_ids(12) == [[0, 1, 2, 3, 4], [5, 6, 7, 8, 9], [10, 11]]
    assert get_paginated_ids(0) == [[]]


@pytest.mark.parametrize(
    "kind, roles, message",
    [
        ("radar", AXES, "Unknown chart type"),
        ("bar", {**AXES, "yAxis": "x"}, "no column 'x'"),
        ("pie", AXES, "nameKey"),
    ],
)
def test_rejects_unknown_chart_types_roles_and_columns(spark, kind, roles, message):
    with pytest.raises(ValueError, match=message):
        build_documents(spark.range(1), kind, "Title", roles)


def test_export_preserves_text_and_rerun_replaces_account_files(
    spark, tables, tmp_path
):
    names = [
        "",
        " a,b ",
        'say "hi" \\',
        "two\nlines",
        "two\r\nlines",
        "two\rlines",
        "#🍔",
        "null",
    ]
    data_dir = tables(
        pos_locations=[b.location("one"), b.location("two", account_id="A2")],
        pos_orders=[
            b.order("a", "one", -5),
            b.order("b", "two", created_at=b.utc_datetime("2024-12-31T23:59:59")),
        ],
        pos_order_items=[b.line("a", name) for name in names],
    )
    full_export_df = export_owner_sales(spark, data_dir, str(tmp_path))
    assert {tuple(map(str, row)) for row in to_multiset(full_export_df)} == {
        ("A1", "2025-01-01", "orders", "1", "1", "-0.05", "1"),
        ("A1", "2025-01-01", "order_items", "8", "1", "40.00", "8"),
        ("A2", "2024-12-01", "orders", "1", "1", "10.00", "1"),
    }
    assert (
        export_owner_sales(spark, data_dir, str(tmp_path), account_id="A1").count() == 2
    )
    manifest_df = read_table(spark, str(tmp_path), "export_manifest")
    assert to_multiset(manifest_df.drop("folder")) == to_multiset(full_export_df)

    def read_exported_csv(dataset: str) -> list[dict]:
        export_dir = index_by_key(
            manifest_df.filter("account_id = 'A1'"), "dataset", "folder"
        )[dataset]
        (path,) = Path(export_dir.removeprefix("file:")).glob("*.csv")
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.DictReader(file, quoting=csv.QUOTE_NOTNULL))

    assert sorted(
        row["item_name"] for row in read_exported_csv("order_items")
    ) == sorted(names)
    (order,) = read_exported_csv("orders")
    assert list(order) == gold_orders(spark, data_dir).columns
    assert order["created_at"] == "2025-01-02T12:00:00.000000Z"
    assert (order["subtotal"], order["card_brand"]) == ("-0.05", None)


def test_published_views_reflect_subsequent_load_in_new_session(
    spark, tables, tmp_path
):
    renamed_location = b.raw(
        "doordash", "location", b.location_document("doordash", name="Uptown")
    )
    data_dir = tables(
        pos_locations=b.ONE_LOCATION_PER_SOURCE,
        pos_orders=[
            b.order(
                "a",
                "at-doordash",
                source_name="doordash",
                metadata='{"payment_type": "CARD"}',
            )
        ],
        pos_order_items=[b.line("a"), b.line("a")],
        raw_data=[
            renamed_location,
            b.raw("doordash", "order", b.doordash_order(total_charged_to_consumer=7)),
        ],
    )
    order_date = b.NOON.date()
    assert set(to_multiset(publish_lasting_views(spark, data_dir, str(tmp_path)))) == {
        ("published", "Downtown", "doordash", order_date, 1, 1000, 1, 2, 1000),
        ("loaded", "Uptown", "doordash", order_date, 2, 1007, 1, 3, 2000),
    }
    new_session = spark.newSession()
    register_published_views(new_session, str(tmp_path))
    assert (
        new_session.sql(
            "SELECT count(*) FROM ai_order_items WHERE location_name = 'Uptown'"
        ).first()[0]
        == 3
    )


def test_promotes_frequently_queried_metadata_keys_to_orders_view_columns(
    spark, tables
):
    keys_per_query = [
        ["Late", "late", "1st"],
        ["Late", "late", "1st", "STATUS"],
        ["STATUS", "never"],
        ["never", "rare"],
    ]
    keys_per_query += [["commission"]] * 6
    queries = [
        f"SELECT {', '.join(f'metadata->>{key!r}' for key in keys)} FROM orders"
        for keys in keys_per_query
    ]
    data_dir = tables(
        pos_locations=b.ONE_LOCATION_PER_SOURCE,
        pos_orders=[
            b.order(
                "a", metadata='{"Late": false, "late": 1, "1st": [1, "x"], "rare": 2}'
            ),
            b.order("b"),
        ],
        chat_messages=[
            b.message(f"m{i}", metadata={"sql": query})
            for i, query in enumerate(queries)
        ],
    )
    for _ in range(2):
        promoted_df = promote_metadata_fields(spark, data_dir, data_dir)
        assert index_by_key(promoted_df, "field_name", "field_value") == {
            "1st": '[1,"x"]',
            "Late": "false",
        }
    new_session = spark.newSession()
    register_published_views(new_session, data_dir)
    assert new_session.table("ai_orders").columns == [
        *gold_orders(spark, data_dir).columns,
        "1st",
        "Late",
        "never",
    ]
