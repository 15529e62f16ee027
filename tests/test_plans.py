"""Test the physical plan properties that determine job performance on large, skewed tables."""

import contextlib
import io
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tillbook.operators.merging import latest_per_key, join_aggregate
from tillbook.plans import charts, chat, gold, load, quality, sales
from tillbook.sources.warehouse import Table, Warehouse, read_table

REPORTS = [
    getattr(package, name)
    for package in (sales, charts, chat, quality)
    for name in package.__all__
]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


@pytest.fixture(autouse=True)
def nothing_fits_a_broadcast(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "10000",
        }
    )


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_sorts(
    spark, odd_dir, report
):
    plan = get_query_plan(report(spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_daily_report_uses_predicate_pushdown_and_column_pruning(spark, odd_dir):
    plan = get_query_plan(sales.hourly_sales_on_date(spark, odd_dir))
    for predicate in (
        r"EqualTo\(status,completed\)",
        r"GreaterThanOrEqual\(created_at",
        r"LessThan\(created_at",
    ):
        assert re.search(f"PushedFilters: .*{predicate}", plan)
    assert (
        "ReadSchema: struct<created_at:timestamp,status:string,total_amount:bigint>"
        in plan
    )


def test_daily_report_prunes_partitions_of_other_months(spark, tables, tmp_path):
    data_dir = tables(
        pos_orders=[b.order("new"), b.order("old", created_at=b.hours_from_noon(-99))]
    )
    Warehouse(spark, str(tmp_path)).replace(
        "pos_orders", read_table(spark, data_dir, "pos_orders")
    )
    (december_file,) = tmp_path.glob("**/utc_month=2024-12-01/*.parquet")
    december_file.write_text("deliberately corrupted for this test")
    assert sales.sales_on_date(spark, str(tmp_path)).first().order_count == 1


def test_load_shuffles_full_target_rows_once(spark, odd_dir, monkeypatch):
    plans, original_draft = {}, Table.draft

    def capture_plan(table, df, *args):
        plans[table.name] = df._jdf.queryExecution().executedPlan()
        return original_draft(table, df, *args)

    def count_shuffles_per_full_scan(
        node, table_name: str, shuffles: int = 0
    ) -> list[int]:
        children = [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if not children:
            return (
                [shuffles]
                if f"{table_name}.parquet" in node.toString()
                and "record_updated_at" in node.toString()
                else []
            )
        shuffles += node.nodeName() == "Exchange"
        return [
            count
            for child in children
            for count in count_shuffles_per_full_scan(child, table_name, shuffles)
        ]

    monkeypatch.setattr(Table, "draft", capture_plan)
    load.transform_all(spark, odd_dir)
    for table_name in ("pos_orders", "pos_order_items"):
        assert count_shuffles_per_full_scan(
            plans[table_name].executedPlan(), table_name
        ) == [1]


@pytest.mark.parametrize(
    "job", [gold.gold_orders, gold.gold_order_items, load.conform_toast_orders]
)
def test_location_join_shuffles_only_above_broadcast_threshold(
    spark, odd_dir, monkeypatch, job
):
    shuffle_join_pattern = r"SortMergeJoin .*location_id"
    assert not re.search(shuffle_join_pattern, get_query_plan(job(spark, odd_dir)))
    monkeypatch.setattr("tillbook.operators.rows._LARGEST_BROADCAST_TABLE_BYTES", 0)
    assert re.search(shuffle_join_pattern, get_query_plan(job(spark, odd_dir)))


def test_tables_are_written_with_zstd_compression(spark, odd_dir, tmp_path):
    Warehouse(spark, str(tmp_path)).replace(
        "pos_orders", read_table(spark, odd_dir, "pos_orders")
    )
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in tmp_path.glob("**/*.parquet")
    }
    assert codecs == {"ZSTD"}


def test_json_is_parsed_once_for_all_validation_rules(spark, odd_dir):
    assert (
        get_query_plan(load.conform_toast_items(spark, odd_dir)).count("from_json(")
        == 1
    )


def test_orders_view_parses_metadata_only_when_used(spark, odd_dir):
    orders_df = gold.gold_orders(spark, odd_dir)
    assert get_query_plan(orders_df).count("from_json(") == 1
    assert "metadata" not in get_query_plan(
        orders_df.groupBy("location_name").sum("total_amount")
    )


def test_join_aggregate_triggers_skew_join_optimization(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    lookup_df = latest_per_key(
        spark.range(60_000).select(F.col("id").alias("at"), F.abs("id").alias("key")),
        ["key"],
        ["at"],
    )
    joined_df = join_aggregate(facts_df, lookup_df, ["key"], "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_query_plan(joined_df)
