"""Test the CLI end to end, from ingesting export files to answering a question."""

import json
from itertools import permutations

import pytest

from tests import builders as b
from tillbook.cli import build_parser, main
from tillbook.entry_points import ENTRY_POINTS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> list[dict]:
        assert main([*map(str, args), "--json"]) == 0
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_every_entry_point_is_a_subcommand():
    parser = build_parser()
    assert all(
        parser.parse_args([name, "tables"]).function is function
        for name, function in ENTRY_POINTS.items()
    )


def test_pipeline_runs_end_to_end(run, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    catalog_path = tmp_path / "catalog.json"
    landing_dir.mkdir()
    export = {"locations": [b.location_document("toast")], "orders": [b.toast_order()]}
    (landing_dir / "toast_pos_export.json").write_text(json.dumps(export, indent=2))
    catalog_path.write_text(
        json.dumps({"toast": {"taco": {"name": "Fish Taco", "category": "Mains"}}})
    )

    run("import_catalog", catalog_path, warehouse_dir)
    run("extract_folder", landing_dir, warehouse_dir)
    run("transform_all", warehouse_dir, "--output-dir", warehouse_dir)
    assert [
        (row["item_name"], row["units"])
        for row in run("top_selling_items", warehouse_dir)
    ] == [("Fish Taco", 2)]
    assert (
        run("sales_on_date", warehouse_dir, "--day", "2025-01-02")[0]["revenue"] == 850
    )
    assert (
        "**8.5**"
        in run(
            "ask", warehouse_dir, "Revenue yesterday?", "--as-of", "2025-01-03T09:00"
        )[0]["reply"]
    )


def test_watch_folder_ingests_new_files(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for expected_count, order_id in enumerate(("T1", "T2"), 1):
        (landing_dir / f"toast_{order_id}.json").write_text(
            json.dumps({"orders": [b.toast_order(order_id)]})
        )
        assert [
            row["entities"]
            for row in run("watch_folder", landing_dir, tmp_path / "live")
        ] == [expected_count]


@pytest.mark.parametrize(
    "first, second", list(permutations(["watch_folder", "extract_folder"]))
)
def test_streaming_and_batch_jobs_cannot_write_to_same_table(
    run, tmp_path, first, second
):
    landing_dir = tmp_path / "landing"
    warehouse_dir = tmp_path / "warehouse"
    landing_dir.mkdir()
    (landing_dir / "toast.json").write_text(json.dumps({"orders": [b.toast_order()]}))
    run(first, landing_dir, warehouse_dir)
    commit_markers = set(warehouse_dir.glob("*/*.committed"))
    assert main([second, str(landing_dir), str(warehouse_dir)]) == 1
    assert set(warehouse_dir.glob("*/*.committed")) == commit_markers


@pytest.mark.usefixtures("spark")
def test_rejected_sql_prints_error_and_exits_nonzero(odd_dir, capsys):
    assert main(["gated_sql_query", odd_dir, "--text", "DROP TABLE orders"]) == 1
    assert capsys.readouterr().err.startswith("Refused")
