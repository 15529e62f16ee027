"""Test warehouse state after load and repair jobs, including reruns and interrupted runs."""

import pytest

from tests import builders as b
from tests.support import to_multiset, to_dicts, index_by_key
from tillbook.plans.chat import chat_message_intake
from tillbook.plans.gold import gold_order_items, gold_orders
from tillbook.plans.load import quarantine_records, silver_full_refresh
from tillbook.plans.load.run import STEPS, run_load
from tillbook.plans.quality import dedupe_reloaded_orders, load_backlog
from tillbook.sources.warehouse import Warehouse, read_table

CLEAN_TABLES = ("pos_locations", "pos_orders", "pos_order_items")
RUN_PARAMS = {"account_id": "new-owner", "run_at": b.hours_from_noon(500)}


def snapshot_tables(warehouse, table_names=(*CLEAN_TABLES, "quarantine")):
    return {name: to_multiset(warehouse.read(name)) for name in table_names}


@pytest.fixture(scope="module")
def loaded(spark, odd_dir, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")), odd_dir)
    run_load(warehouse, **RUN_PARAMS)
    return warehouse


def test_loaded_rows_have_unique_ids_account_and_audit_timestamps(
    spark, odd_dir, loaded
):
    locations = index_by_key(
        loaded.read("pos_locations"),
        "location_id",
        "account_id",
        "created_at",
        "updated_at",
    )
    assert locations["at-toast"] == (
        "A1",
        b.hours_from_noon(-100),
        RUN_PARAMS["run_at"],
    )
    assert locations["mall"] == ("A1", b.hours_from_noon(-100), b.hours_from_noon(-100))
    assert (
        "new-owner",
        RUN_PARAMS["run_at"],
        RUN_PARAMS["run_at"],
    ) in locations.values()
    for table_name, key_col in (
        ("pos_orders", "order_id"),
        ("pos_order_items", "order_item_id"),
    ):
        seed_created_at = index_by_key(
            read_table(spark, odd_dir, table_name), key_col, "record_created_at"
        )
        timestamps = index_by_key(
            loaded.read(table_name), key_col, "record_created_at", "record_updated_at"
        )
        assert all(
            timestamps[key][0] == seed_created_at[key]
            for key in timestamps.keys() & seed_created_at.keys()
        )
        assert {
            timestamps[key][1] for key in timestamps.keys() - seed_created_at.keys()
        } == {RUN_PARAMS["run_at"]}
        unchanged = (b.hours_from_noon(1), b.hours_from_noon(1))
        updated = (b.hours_from_noon(1), RUN_PARAMS["run_at"])
        inserted = (RUN_PARAMS["run_at"], RUN_PARAMS["run_at"])
        assert set(timestamps.values()) >= {unchanged, updated, inserted}


def test_load_creates_no_orphan_records(loaded):
    locations_df, orders_df, items_df = map(loaded.read, CLEAN_TABLES)
    assert [
        row["location_id"]
        for row in to_dicts(orders_df.join(locations_df, "location_id", "left_anti"))
    ] == ["nowhere"]
    assert [
        row["order_id"]
        for row in to_dicts(items_df.join(orders_df, "order_id", "left_anti"))
    ] == ["no such order"]


def test_all_errors_are_quarantined_with_raw_payload(loaded):
    raw_payloads = index_by_key(loaded.read("raw_data"), "raw_id", "data")
    quarantine = to_dicts(loaded.read("quarantine"))
    assert len(quarantine) == sum(
        row["errors"] for row in to_dicts(loaded.read("load_report"))
    )
    assert all(
        row["reason"] and row["data"] == raw_payloads[row["raw_id"]]
        for row in quarantine
    )
    assert {row["step"] for row in quarantine} == set(STEPS)


def test_load_clears_backlog(spark, loaded):
    loaded.replace("raw_data", loaded.read("raw_data"))
    backlog = to_dicts(load_backlog(spark, loaded.root))
    assert {(row["state"], row["revenue_change"]) for row in backlog} == {
        ("current", 0),
        ("rejected", 0),
    }


def test_running_steps_individually_matches_single_run(
    spark, odd_dir, loaded, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), odd_dir)
    for step in STEPS:
        run_load(warehouse, [step], **RUN_PARAMS)
    assert snapshot_tables(warehouse) == snapshot_tables(loaded)


@pytest.mark.parametrize("uncommitted", ["pos_order_items", "load_report"])
def test_rerun_recovers_from_failure_between_commits(
    spark, odd_dir, loaded, tmp_path, stop_at, uncommitted
):
    warehouse = Warehouse(spark, str(tmp_path), odd_dir)
    with stop_at(f"/{uncommitted}/"):
        run_load(warehouse, **RUN_PARAMS)
    run_load(warehouse, **RUN_PARAMS)
    assert snapshot_tables(warehouse) == snapshot_tables(loaded)
    assert snapshot_tables(warehouse, ["load_report"]) == snapshot_tables(
        loaded, ["load_report"]
    )


def test_rejects_unknown_steps(spark, odd_dir):
    with pytest.raises(ValueError, match="Steps must be among"):
        run_load(Warehouse(spark, seed_dir=odd_dir), ["payments"])


def test_load_fails_without_committing_when_catalog_is_missing(
    spark, odd_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="item_catalog"):
        run_load(Warehouse(spark, str(tmp_path), odd_dir, seeded=["raw_data"]))
    assert not list(tmp_path.glob("*/*.committed"))


def test_full_refresh_overwrites_existing_rows(spark, tables, loaded, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_all(
        {name: loaded.read(name) for name in (*CLEAN_TABLES, "quarantine")}
    )
    raw = [
        b.raw("toast", "location", b.location_document("toast")),
        b.raw("toast", "order", b.toast_order()),
    ]
    silver_full_refresh(spark, tables(raw_data=raw), warehouse.root)
    assert [rows.total() for rows in snapshot_tables(warehouse).values()] == [
        1,
        1,
        1,
        0,
    ]


def test_rejected_documents_are_written_and_counted(spark, odd_dir, tmp_path):
    rejected_count = quarantine_records(spark, odd_dir, str(tmp_path)).count()
    assert (
        read_table(spark, str(tmp_path), "rejected_documents")
        .filter("data IS NOT NULL")
        .count()
        == rejected_count
    )
    assert (
        sum(
            row["documents"]
            for row in to_dicts(read_table(spark, str(tmp_path), "rejection_counts"))
        )
        == rejected_count
    )


def test_order_deduplication_cascades_to_items_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    assert (
        sum(
            row["removed_orders"]
            for row in to_dicts(dedupe_reloaded_orders(spark, odd_dir, str(tmp_path)))
        )
        == 2
    )
    orders_df, items_df = (
        read_table(spark, str(tmp_path), name) for name in CLEAN_TABLES[1:]
    )
    assert [
        row["order_id"]
        for row in to_dicts(items_df.join(orders_df, "order_id", "left_anti"))
    ] == ["no such order"]
    assert not any(
        row["removed_orders"]
        for row in to_dicts(dedupe_reloaded_orders(spark, str(tmp_path)))
    )


def test_message_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    names = ("accepted_messages", "refused_messages", "chat_conversations")
    outcomes = index_by_key(
        chat_message_intake(spark, odd_dir, warehouse.root), "message_id", "outcome"
    )
    first_snapshot = snapshot_tables(warehouse, names)
    chat_message_intake(spark, odd_dir, warehouse.root)
    assert snapshot_tables(warehouse, names) == first_snapshot
    accepted = dict.fromkeys(
        index_by_key(warehouse.read("accepted_messages"), "message_id", "role"),
        "accepted",
    )
    assert (
        accepted
        | index_by_key(warehouse.read("refused_messages"), "message_id", "outcome")
        == outcomes
    )


def test_republishing_replaces_views(spark, odd_dir, empty_dir):
    for publish, view_name in (
        (gold_orders, "ai_orders"),
        (gold_order_items, "ai_order_items"),
    ):
        assert publish(spark, odd_dir).count() == spark.table(view_name).count() > 0
        publish(spark, empty_dir)
        assert spark.table(view_name).isEmpty()


def test_backlog_predicts_revenue_change_from_load(spark, tables, tmp_path):
    def build_raw_order(order_id: str, store_id: str, total: int) -> dict:
        return b.raw(
            "doordash",
            "order",
            b.doordash_order(
                order_id, store_id=store_id, total_charged_to_consumer=total
            ),
        )

    new_location = b.raw("doordash", "location", b.location_document("doordash", "L2"))
    data_dir = tables(
        pos_locations=b.ONE_LOCATION_PER_SOURCE,
        pos_orders=[
            b.order(
                key, "at-doordash", 1000, source_name="doordash", source_order_id="D1"
            )
            for key in "ab"
        ],
        raw_data=[
            new_location,
            build_raw_order("D1", "L1", 1300),
            build_raw_order("D2", "L2", 50),
            build_raw_order("D3", "unknown", 7),
        ],
    )
    revenue_changes = index_by_key(
        load_backlog(spark, data_dir), "state", "revenue_change"
    )
    assert revenue_changes == {"stale": 600, "missing": 50, "rejected": 0}
    orders_df = run_load(Warehouse(spark, str(tmp_path), data_dir))["pos_orders"]
    assert sum(row["total_amount"] for row in to_dicts(orders_df)) == 2000 + 650
