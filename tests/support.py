"""Helpers for writing small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tillbook import plain_sql

_TEXT = pa.string()
_WHOLE = pa.int64()
_INSTANT = pa.timestamp("us", "UTC")


def _columns(data_type: pa.DataType, names: str) -> list[tuple[str, pa.DataType]]:
    return [(name, data_type) for name in names.split()]


_VARIATION = pa.struct(
    [
        ("id", _TEXT),
        (
            "item_variation_data",
            pa.struct(
                [("name", _TEXT), ("price_money", pa.struct([("amount", _WHOLE)]))]
            ),
        ),
    ]
)
SCHEMAS = {
    "feed_files": [
        ("file_id", _WHOLE),
        *_columns(_TEXT, "source_name file_name body"),
        ("arrived_at", _INSTANT),
    ],
    "raw_data": [
        ("raw_id", _WHOLE),
        *_columns(_TEXT, "source_name entity_type source_entity_id data"),
        ("created_at", _INSTANT),
    ],
    "square_catalog": [
        ("object_no", _WHOLE),
        *_columns(_TEXT, "type id"),
        ("category_data", pa.struct([("name", _TEXT)])),
        (
            "item_data",
            pa.struct(
                [
                    *_columns(_TEXT, "name category_id"),
                    ("variations", pa.list_(_VARIATION)),
                ]
            ),
        ),
    ],
    "item_catalog": _columns(_TEXT, "item_id source_name name category"),
    "accounts": [
        *_columns(_TEXT, "account_id email franchise_name"),
        *_columns(_INSTANT, "created_at updated_at"),
    ],
    "pos_locations": [
        *_columns(_TEXT, "location_id account_id source_name source_location_id name"),
        *_columns(_TEXT, "address_line_1 city state postal_code country timezone"),
        *_columns(_INSTANT, "created_at updated_at"),
    ],
    "pos_orders": [
        *_columns(_TEXT, "order_id location_id source_name source_order_id"),
        *_columns(_INSTANT, "created_at closed_at"),
        *_columns(_TEXT, "status fulfillment_method"),
        *_columns(_WHOLE, "subtotal tax_amount tip_amount total_amount"),
        ("metadata", _TEXT),
        *_columns(_INSTANT, "record_created_at record_updated_at"),
    ],
    "pos_order_items": [
        *_columns(
            _TEXT, "order_item_id order_id source_name source_order_item_id item_name"
        ),
        ("quantity", pa.int32()),
        *_columns(_WHOLE, "unit_price total_price"),
        ("category", _TEXT),
        *_columns(_INSTANT, "record_created_at record_updated_at"),
    ],
    "chat_conversations": [
        *_columns(_TEXT, "conversation_id account_id title"),
        *_columns(_INSTANT, "created_at updated_at"),
    ],
    "chat_messages": [
        *_columns(_TEXT, "message_id conversation_id account_id role content metadata"),
        ("created_at", _INSTANT),
    ],
    "owner_questions": [
        *_columns(_WHOLE, "question_id conversation_no"),
        *_columns(_TEXT, "account_id question"),
        ("asked_at", _INSTANT),
    ],
}
_JSON_COLUMNS = ("data", "metadata")


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows.pop(name, []), pa.schema(columns)),
            data_dir / f"{name}.parquet",
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def with_gate_relations(query: str) -> str:
    """Wrap a DuckDB query with CTEs for the five allowlisted relations and apply PostgreSQL null ordering."""
    relations = {
        name: f"FROM pos_{name}" for name in ("locations", "orders", "order_items")
    }
    relations |= {
        f"ai_{name}": plain_sql.statement(f"gold_{name}")
        for name in ("orders", "order_items")
    }
    ctes = ", ".join(f"{name} AS (\n{sql}\n)" for name, sql in relations.items())
    null_order = "SET default_null_order = 'nulls_last_on_asc_first_on_desc'"
    return f"{null_order}; WITH {ctes} FROM (\n{query.rstrip(';')}\n)"


def to_json_multiset(rows: Iterable[dict]) -> Counter:
    """Return a multiset of row values normalized to match a JSON round trip, ignoring row order and column names."""

    def to_json_value(value):
        if isinstance(value, datetime):
            return (
                value.astimezone(UTC)
                .isoformat(timespec="milliseconds")
                .replace("+00:00", "Z")
            )
        if isinstance(value, date):
            return value.isoformat()
        return round(float(value), 6) if isinstance(value, float | Decimal) else value

    return Counter(tuple(map(to_json_value, row.values())) for row in rows)


def to_dicts(rows: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def index_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Map each row's unique key to its value in the given column, or to a tuple of values for multiple columns."""
    records = to_dicts(rows)
    values_by_key = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in records
    }
    assert len(values_by_key) == len(records), f"{key} repeats"
    return values_by_key


def _normalize_value(column_name: str, value):
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    if isinstance(value, list):
        return tuple(value)
    if column_name in _JSON_COLUMNS and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def to_multiset(rows: DataFrame | pa.Table) -> Counter:
    """Return a multiset of normalized rows, ignoring row order and JSON formatting."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(_normalize_value(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        extra or missing
    ), f"{len(extra)} unexpected: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"
