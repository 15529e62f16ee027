"""Tests that streaming results are independent of batch boundaries and restarts."""

import shutil
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import builders as b
from tests.support import SCHEMAS, assert_same_rows, to_dicts, query_duckdb
from tillbook import plain_sql, streaming
from tillbook.sources.folders import Folder
from tillbook.sources.warehouse import Warehouse, read_table
from tillbook.streaming import live_table, running
from tillbook.streaming.reading import read_live_table

MAIN_TABLES = {
    "stream_feed_ingest": "raw_data",
    "stream_orders_upsert": "live_orders",
    "stream_hourly_sales": "hourly_sales",
    "stream_order_payments": "order_payments",
    "stream_cancellation_alerts": "cancellation_alerts",
    "stream_uncatalogued_items": "uncatalogued_items",
}
SIDE_TABLES = {
    "stream_feed_ingest": ("unreadable_files", "file_id", "unreadable_feed_files"),
    "stream_orders_upsert": ("rejected_versions", "raw_id", "judged_orders"),
}


@pytest.mark.parametrize("name", MAIN_TABLES)
def test_resumes_after_mid_batch_failure(spark, odd_dir, tmp_path, stop_at, name):
    def run_stream():
        return getattr(streaming, name)(spark, odd_dir, str(tmp_path), batches=4)

    with stop_at(f"/{MAIN_TABLES[name]}/batch-000000001"):
        run_stream()
    assert_same_rows(run_stream(), query_duckdb(odd_dir, plain_sql.statement(name)))
    if name in SIDE_TABLES:
        table, key, statement = SIDE_TABLES[name]
        expected_sql = f"SELECT {key}, reason FROM ({plain_sql.statement(statement)}) WHERE reason IS NOT NULL"
        assert_same_rows(
            read_table(spark, str(tmp_path), table).select(key, "reason"),
            query_duckdb(odd_dir, expected_sql),
        )


@pytest.mark.parametrize("name", MAIN_TABLES)
def test_resumed_stream_reflects_overwritten_source_tables(
    spark, odd_dir, tmp_path, name
):
    sources = Warehouse(spark, str(shutil.copytree(odd_dir, tmp_path / "data")))
    full_tables = {
        table: sources.read(table)
        for table in ("feed_files", "raw_data", "pos_orders", "pos_locations")
    }
    stale_values = {
        "total_amount": F.lit(1).cast("long"),
        "status": F.expr("IF(order_id < 'o3', status, 'voided')"),
    }
    sources.replace_all(
        {
            "feed_files": full_tables["feed_files"].filter("file_id % 2 = 0"),
            "raw_data": full_tables["raw_data"].filter("raw_id % 2 = 0"),
            "pos_orders": full_tables["pos_orders"]
            .filter("order_id != 'o2'")
            .withColumns(stale_values),
            "pos_locations": full_tables["pos_locations"].withColumn(
                "name", F.lit("Renamed later")
            ),
        }
    )
    run_stream = partial(
        getattr(streaming, name), spark, sources.root, str(tmp_path / "live"), batches=1
    )
    run_stream()
    sources.replace_all(full_tables)
    assert_same_rows(run_stream(), query_duckdb(odd_dir, plain_sql.statement(name)))


def test_batch_size_is_capped(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(running, "BATCH_BYTES", 100)
    assert running.compute_bytes_per_batch(Folder(spark, odd_dir), 3) == 100


def test_replaying_unacknowledged_batch_is_idempotent(
    spark, odd_dir, tmp_path, stop_at
):
    with stop_at("/hourly_sales/batch-000000001", committed=True):
        streaming.stream_hourly_sales(spark, odd_dir, str(tmp_path))
    resumed_df = streaming.stream_hourly_sales(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        resumed_df, query_duckdb(odd_dir, plain_sql.statement("stream_hourly_sales"))
    )


def test_live_table_is_up_to_date_between_snapshots(
    spark, odd_dir, tmp_path, stop_at, monkeypatch
):
    monkeypatch.setattr(live_table, "BATCHES_PER_SNAPSHOT", 2)
    with stop_at("/hourly_sales/snapshot-000000002"):
        streaming.stream_hourly_sales(spark, odd_dir, str(tmp_path), batches=3)
    with pytest.raises(ValueError, match="still writing"):
        read_table(spark, str(tmp_path), "hourly_sales")
    live_df = read_live_table(spark, str(tmp_path), "hourly_sales")
    assert {Path(file).parent.name.split("-")[0] for file in live_df.inputFiles()} == {
        "snapshot",
        "batch",
    }
    assert_same_rows(
        live_df, query_duckdb(odd_dir, plain_sql.statement("stream_hourly_sales"))
    )


def test_deduplicates_orders_across_batches(spark, tables):
    duplicates = [b.order(f"copy{i}", source_order_id="T1") for i in range(30)]
    hourly_df = streaming.stream_hourly_sales(
        spark, tables(pos_locations=[b.location("at-toast")], pos_orders=duplicates)
    )
    assert [(row["order_count"], row["revenue"]) for row in to_dicts(hourly_df)] == [
        (1, 1000)
    ]


def test_late_orders_in_new_file_retract_alert(spark, tmp_path):
    def write_table_file(table: str, filename: str, rows: list[dict]) -> None:
        table_dir = Path(tmp_path, "data", f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])), table_dir / filename
        )

    def collect_alerts() -> list[tuple]:
        alerts_df = streaming.stream_cancellation_alerts(
            spark, str(tmp_path / "data"), str(tmp_path / "live")
        )
        return sorted(
            (row["window_start"], row["order_count"]) for row in to_dicts(alerts_df)
        )

    write_table_file("pos_locations", "all", [b.location("at-toast")])
    write_table_file(
        "pos_orders", "early", [b.order(f"lost{i}", status="voided") for i in range(2)]
    )
    assert collect_alerts() == [(b.hours_from_noon(-3), 2), (b.NOON, 2)]
    write_table_file(
        "pos_orders",
        "late",
        [b.order(f"sold{i}", created_at=b.hours_from_noon(4)) for i in range(7)],
    )
    assert collect_alerts() == [(b.hours_from_noon(-3), 2)]


def test_payment_join_for_resent_orders_matches_joining_all_versions(spark, tables):
    orders = [
        b.raw("square", "order", b.square_order(), arrival_hour)
        for arrival_hour in range(0, 120, 3)
    ]
    payments = [
        b.raw("square", "payment", b.square_payment(f"P{n % 3}"), n * 7 % 170 - 30)
        for n in range(60)
    ]
    sub_minute_arrivals = [seconds / 3600 for seconds in range(5, 60, 10)]
    orders += [
        b.raw("square", "order", b.square_order("S2"), arrival_hour)
        for arrival_hour in sub_minute_arrivals
    ]
    payments += [
        b.raw(
            "square",
            "payment",
            b.square_payment(f"edge {bound + arrival_hour}", "S2"),
            bound + arrival_hour,
        )
        for bound in (-24, 24)
        for arrival_hour in (0, *sub_minute_arrivals, 59 / 3600)
    ]
    data_dir = tables(raw_data=orders + payments)
    expected = query_duckdb(data_dir, plain_sql.statement("stream_order_payments"))
    assert_same_rows(
        streaming.stream_order_payments(spark, data_dir, batches=2), expected
    )
