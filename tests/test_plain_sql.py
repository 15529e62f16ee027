"""Test how entry points without a plain SQL equivalent handle empty tables."""

import pyarrow as pa
import pytest
from tillbook import plain_sql
from tillbook.entry_points import ENTRY_POINTS

ENTRY_POINTS_WITH_SQL = [name for name in ENTRY_POINTS if plain_sql.has_statement(name)]


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in ENTRY_POINTS
        if name not in (*ENTRY_POINTS_WITH_SQL, "chart_documents")
    ],
)
def test_entry_points_without_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert ENTRY_POINTS[name](spark, empty_dir).collect() == []


def test_dashboard_returns_only_zero_filled_first_week_for_empty_tables(
    spark, empty_dir
):
    points = ENTRY_POINTS["chart_documents"](spark, empty_dir).collect()
    assert [(point.chart_type, point.dollars) for point in points] == [("line", 0)] * 7
