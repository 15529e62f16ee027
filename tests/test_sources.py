"""Test warehouse tables, shared storage, landing zones and catalog files. Malformed files are synthetic test data."""

import json
import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import builders as b
from tests.support import assert_same_rows, to_dicts, index_by_key
from tillbook.plans.catalog.menu import get_curated_entries, extract_menu_items
from tillbook.sources.catalog_files import read_catalog, read_menu_export, write_catalog
from tillbook.sources.folders import Folder, get_shared_root, stage
from tillbook.sources.landing import read_exports, restore_exports
from tillbook.sources.warehouse import Warehouse, read_table


@pytest.fixture(params=["mounted", "hadoop"])
def any_folder(request, spark, tmp_path):
    """An empty directory that tasks can access either directly or only through the Hadoop FileSystem API."""
    if request.param == "mounted":
        return str(tmp_path)
    cluster = f"c{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{cluster}.link./data", tmp_path.as_uri()
    )
    return f"viewfs://{cluster}/data/folder"


def test_replace_all_leaves_tables_unchanged_if_any_write_fails(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_all({"first": spark.range(1), "second": spark.range(2)})
    failing_df = spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        warehouse.replace_all({"first": spark.range(5), "second": failing_df})
    assert [warehouse.read(name).count() for name in ("first", "second")] == [1, 2]


def test_replacing_table_from_itself_preserves_reader_snapshots(spark, any_folder):
    warehouse = Warehouse(spark, any_folder)
    snapshot_df = warehouse.replace("numbers", spark.range(3))
    warehouse.replace("numbers", warehouse.read("numbers").filter("id > 0"))
    assert (snapshot_df.count(), read_table(spark, any_folder, "numbers").count()) == (
        3,
        2,
    )


def test_seed_tables_are_read_until_replaced_and_never_modified(
    spark, tables, tmp_path
):
    seed_dir = tables(accounts=[b.account("A1"), b.account("A2")])
    original_contents = {path: path.read_bytes() for path in Path(seed_dir).iterdir()}
    warehouse = Warehouse(spark, str(tmp_path), seed_dir)
    warehouse.replace(
        "accounts", warehouse.read("accounts").filter("account_id = 'A2'")
    )
    assert [row["account_id"] for row in to_dicts(warehouse.read("accounts"))] == ["A2"]
    assert {
        path: path.read_bytes() for path in Path(seed_dir).iterdir()
    } == original_contents


def test_folder_listing_handles_special_characters(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "a, b%20é"))
    assert folder.names() == []
    folder.create()
    assert folder.names() == []
    for name in ("x,y", "z"):
        folder.touch(name)
    assert sorted(folder.names()) == ["x,y", "z"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pos_orders"):
        read_table(spark, str(tmp_path), "pos_orders")


def test_staged_data_is_written_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stage(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_infers_export_source_from_directory_or_file_name(spark, tmp_path):
    sources = {
        "square/orders.json": "square",
        "toast_pos_export.json": "toast",
        "doordash/2025_01_a.json": "doordash",
    }
    for name in sources:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("{}")
        os.utime(tmp_path / name, (0, b.NOON.timestamp()))
    actual = index_by_key(
        read_exports(spark, str(tmp_path)), "file_name", "source_name", "arrived_at"
    )
    assert actual == {name: (source, b.NOON) for name, source in sources.items()}


def test_archived_exports_round_trip_through_landing_zone(spark, odd_dir, any_folder):
    archive_df = read_table(spark, odd_dir, "feed_files")
    landing_dir = f"{any_folder}/landing zone"
    restore_exports(archive_df, landing_dir)
    expected_df = archive_df.select(
        "file_id", "arrived_at", F.concat("body", F.lit("\n"))
    )
    assert_same_rows(
        read_exports(spark, landing_dir).select("file_id", "arrived_at", "body"),
        expected_df,
    )
    toast_dfs = (
        df.filter("source_name = 'toast'")
        for df in (read_exports(spark, landing_dir), archive_df)
    )
    assert_same_rows(*(df.select("file_id") for df in toast_dfs))


def test_catalog_round_trips_through_multiple_files(spark, odd_dir, tmp_path):
    catalog_df = read_table(spark, odd_dir, "item_catalog")
    path = tmp_path / "catalog"
    write_catalog(catalog_df, str(path), entries_per_file=3)
    documents = [
        json.loads(file.read_text())
        for file in path.glob("part-*")
        if file.stat().st_size
    ]
    assert len(documents) > 4
    assert {"name": "Taco", "category": "Mains"} in [
        document.get("toast", {}).get("taco") for document in documents
    ]
    assert_same_rows(read_catalog(spark, str(path)), get_curated_entries(catalog_df))
    with pytest.raises(PySparkException, match="already exists"):
        write_catalog(catalog_df, str(path))


def test_read_catalog_ignores_comments_and_rejects_truncated_json(spark, tmp_path):
    path = tmp_path / "catalog.json"
    path.write_text(
        json.dumps(
            {
                "_comment": "a note",
                "toast": {"_comment": "a note", "t1": {"name": "Tea"}},
            }
        )
    )
    assert index_by_key(
        read_catalog(spark, str(path)), "item_id", "name", "category"
    ) == {"t1": ("Tea", None)}
    path.write_text(path.read_text()[:-1])
    with pytest.raises(PySparkException, match="not a complete JSON object"):
        read_catalog(spark, str(path)).collect()


def test_extracts_items_and_prices_from_menu_export(spark, tmp_path):
    path = tmp_path / "catalog.json"
    path.write_text(
        json.dumps(
            {
                "objects": [
                    b.menu_category("C1", "Sides"),
                    b.menu_item("fries", ("V", "Large", 5)),
                ]
            }
        )
    )
    items_df = extract_menu_items(read_menu_export(spark, str(path)))
    assert index_by_key(items_df, "item_id", "item_name", "raw_category", "price") == {
        "V": ("French Fries Large", "Sides", 5)
    }
