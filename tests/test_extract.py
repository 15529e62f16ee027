"""Test the warehouse tables written by extraction. The malformed files are synthetic."""

import json

import pytest

from tests import builders as b
from tests.support import to_multiset, to_dicts, index_by_key
from tillbook.commands import extract_folder
from tillbook.plans.extract import extract_all_sources, raw_upsert
from tillbook.sources.warehouse import read_table


def test_extraction_is_idempotent_and_quarantines_unreadable_files(
    spark, tables, tmp_path, caplog
):
    order = b.toast_order(note=None, weight=12.0, extra={"emoji": "🍔\n"})
    files = [
        b.feed_file("toast", body)
        for body in ({"orders": [order]}, '{"orders": [{"guid": "cut"}', "")
    ]
    data_dir = tables(feed_files=[*files, b.feed_file("kiosk", {})])
    output_dir = str(tmp_path)
    extract_all_sources(spark, data_dir, output_dir)
    first_run_rows = to_multiset(read_table(spark, output_dir, "raw_data"))
    extract_all_sources(spark, data_dir, output_dir)

    raw_df = read_table(spark, output_dir, "raw_data")
    assert to_multiset(raw_df) == first_run_rows
    assert [json.dumps(json.loads(row["data"])) for row in to_dicts(raw_df)] == [
        json.dumps(order)
    ]
    assert all(
        "source_name=toast/entity_type=order" in file for file in raw_df.inputFiles()
    )
    reasons = [
        row["reason"]
        for row in to_dicts(read_table(spark, output_dir, "unreadable_files"))
    ]
    assert sorted(reasons) == ["empty", "malformed", "unknown_source"]
    file_names_df = read_table(spark, output_dir, "unreadable_files").select(
        "source_name", "file_name"
    )
    assert ("kiosk", "export.json") in to_multiset(file_names_df)
    assert "No payments.json arrived from square" in caplog.text


def test_preserves_numeric_literals_and_quarantines_empty_files(spark, tmp_path):
    order = r'{"guid":"T1","note":"1.50 \" 2e3","long":12345678901234567.89,"far":[1e400,-0.10,7]}'
    landing_dir = tmp_path / "in box"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    (landing_dir / "toast_a +b%.json").write_text(f'{{"orders": [{order}]}}')
    (landing_dir / "toast_é empty.json").touch()
    extract_folder(spark, str(landing_dir), output_dir)
    assert [
        row["data"] for row in to_dicts(read_table(spark, output_dir, "raw_data"))
    ] == [order]
    quarantined_df = read_table(spark, output_dir, "unreadable_files")
    assert index_by_key(quarantined_df, "file_name", "reason") == {
        "toast_é empty.json": "empty"
    }


def test_extraction_filters_by_source(spark, odd_dir):
    assert {
        row["source_name"]
        for row in to_dicts(extract_all_sources(spark, odd_dir, source="square"))
    } == {"square"}
    with pytest.raises(ValueError, match="Unknown source"):
        extract_all_sources(spark, odd_dir, source="kiosk")


def test_upsert_assigns_unused_raw_ids_in_arrival_order(spark, odd_dir, tmp_path):
    max_existing_id = max(
        row["raw_id"] for row in to_dicts(read_table(spark, odd_dir, "raw_data"))
    )
    results = to_dicts(raw_upsert(spark, odd_dir, str(tmp_path)))
    rows = index_by_key(
        read_table(spark, str(tmp_path), "raw_data"),
        "raw_id",
        "created_at",
        "file_id",
        "element_no",
    )
    arrival_keys = [rows[raw_id] for raw_id in sorted(rows) if raw_id > max_existing_id]
    assert len(arrival_keys) == sum(row["action"] == "inserted" for row in results) > 0
    assert arrival_keys == sorted(arrival_keys)
    assert {raw_id for raw_id in rows if raw_id <= max_existing_id} == {
        row["stored_raw_id"] for row in results
    } - {None}


def test_raw_ids_increase_monotonically_across_arrays_and_files(
    spark, odd_dir, tmp_path
):
    extract_all_sources(spark, odd_dir, str(tmp_path))
    rows = index_by_key(
        read_table(spark, str(tmp_path), "raw_data"),
        "raw_id",
        "created_at",
        "file_id",
        "element_no",
    )
    assert [rows[raw_id] for raw_id in sorted(rows)] == sorted(rows.values())


def test_empty_batch_upsert_is_noop(spark, tables, tmp_path):
    data_dir = tables(raw_data=[b.raw("toast", "order", b.toast_order())])
    assert [
        row["action"] for row in to_dicts(raw_upsert(spark, data_dir, str(tmp_path)))
    ] == ["kept"]
    assert to_multiset(read_table(spark, str(tmp_path), "raw_data")) == to_multiset(
        read_table(spark, data_dir, "raw_data")
    )
