"""Load orchestration: validate the raw documents, apply the steps in dependency order, and commit.

No table is committed until all of them are written, and every step is idempotent, so an interrupted
load can safely be rerun.
"""

from collections.abc import Collection, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_zero
from tillbook.model import ORDER_KEY, TABLE_SCHEMAS
from tillbook.operators.merging import latest_per_key
from tillbook.operators.rows import empty_df, union_all
from tillbook.plans.catalog.menu import build_price_list
from tillbook.plans.documents import latest_versions, parse_document_parts
from tillbook.plans.load import conform
from tillbook.plans.load.conform import filter_accepted
from tillbook.plans.load.steps import (
    refresh_metadata,
    upsert_lines,
    upsert_locations,
    upsert_orders,
)
from tillbook.sources.folders import stage
from tillbook.sources.warehouse import Warehouse, commit_all

STEPS = ("locations", "orders", "order_items", "metadata")
UNASSIGNED_ACCOUNT = "00000000-0000-0000-0000-000000000000"

# The parts of an order's document that each step needs.
_ORDER_PARTS = {
    "orders": ("header",),
    "order_items": ("header", "lines"),
    "metadata": ("details",),
}


def _validate_orders_by_step(
    raw: DataFrame,
    locations: DataFrame,
    existing_orders: DataFrame,
    steps: Collection[str],
) -> dict[str, DataFrame]:
    """Map each step that reads orders to the latest order documents, with that step's rejection ``reason``.

    Documents are parsed once for all steps and staged; the raw payload is kept only for rows that will
    be quarantined. ``order_id`` is the id of the order's most recently loaded row if ``is_stored`` is
    true, and otherwise the id that the orders step assigns.
    """
    reason_columns = {step: f"{step}_reason" for step in _ORDER_PARTS if step in steps}
    if not reason_columns:
        return {}
    parts = sorted({part for step in reason_columns for part in _ORDER_PARTS[step]})
    sort_columns = ["record_created_at", "order_id"]
    latest_orders = (
        latest_versions(raw, "order")
        .withColumn("source_order_id", F.col("source_entity_id"))
        .join(
            latest_per_key(
                existing_orders.select(*ORDER_KEY, *sort_columns),
                ORDER_KEY,
                sort_columns,
            ),
            ORDER_KEY,
            "left",
        )
        .withColumn("is_stored", F.col("order_id").isNotNull())
        .withColumn("order_id", F.ifnull("order_id", conform.new_order_id()))
        .drop("entity_type", "landed_at", "record_created_at")
    )
    orders = parse_document_parts(latest_orders, *parts)
    if "header" in parts:
        orders = conform.validate_orders(orders, locations).withColumn(
            "orders_reason", F.col("reason")
        )
    if "lines" in parts:
        orders = conform.judge_lines(orders).withColumn(
            "order_items_reason", F.col("reason")
        )
    if "details" in parts:
        order_exists = (
            F.col("is_stored") | F.col("orders_reason").isNull()
            if "orders" in steps
            else F.col("is_stored")
        )
        orders = orders.withColumn(
            "metadata_reason",
            F.ifnull("unreadable", F.when(~order_exists, "unknown_order")),
        )
    is_rejected = F.coalesce(*reason_columns.values()).isNotNull()
    staged = stage(
        orders.withColumn("data", F.when(is_rejected, F.col("data"))).drop(
            "reason", "unreadable"
        )
    )
    return {
        step: staged.withColumnRenamed(column, "reason")
        for step, column in reason_columns.items()
    }


def _build_step_outcomes(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per step and document, with the ``loaded`` row count or the rejection reason and raw payload."""

    def build_outcomes(step: str) -> DataFrame:
        row_count = (
            null_to_zero(F.array_size("lines")) if step == "order_items" else F.lit(1)
        )
        columns = {
            "step": F.lit(step),
            "loaded": F.when(F.col("reason").isNull(), row_count).otherwise(0),
        }
        return (
            validated[step]
            .withColumns(columns)
            .select(*TABLE_SCHEMAS["quarantine"], "loaded")
        )

    return union_all(map(build_outcomes, validated))


def _build_quarantine_and_report(
    validated: Mapping[str, DataFrame], quarantine: DataFrame
) -> dict[str, DataFrame]:
    """Build the ``load_report`` and the updated ``quarantine``, which retains rows from steps that didn't run."""
    outcomes = _build_step_outcomes(validated)
    rejected = outcomes.filter(F.col("reason").isNotNull()).drop("loaded")
    return {
        "quarantine": quarantine.filter(~F.col("step").isin(*validated)).unionByName(
            rejected
        ),
        "load_report": outcomes.groupBy("step", "source_name").agg(
            F.count("*").alias("documents"),
            F.sum("loaded").alias("loaded"),
            F.count("reason").alias("errors"),
        ),
    }


def run_load(
    warehouse: Warehouse,
    steps: Collection[str] = STEPS,
    account_id: str = UNASSIGNED_ACCOUNT,
    run_at: datetime | None = None,
    from_scratch: bool = False,
) -> dict[str, DataFrame]:
    """Run some or all steps over a warehouse's raw table, and return the tables that were written.

    Each step sees the output of earlier steps. ``from_scratch`` runs a full refresh: the clean tables
    are treated as empty, while readers keep seeing the old versions until the new ones are committed.
    """
    if not steps or set(steps) - set(STEPS):
        raise ValueError(f"Steps must be among {', '.join(STEPS)}; got {list(steps)}.")

    def read_existing(table: str) -> DataFrame:
        return (
            empty_df(warehouse.spark, TABLE_SCHEMAS[table])
            if from_scratch
            else warehouse.read_or_empty(table)
        )

    raw = warehouse.read("raw_data")
    now = F.lit(run_at or datetime.now(UTC))
    locations = read_existing("pos_locations")
    orders = read_existing("pos_orders")
    validated, drafts, updated_tables = {}, {}, {}

    if "locations" in steps:
        validated["locations"] = stage(conform.validate_locations(raw))
        upserted = upsert_locations(
            locations, filter_accepted(validated["locations"]), account_id, now
        )
        drafts["pos_locations"] = warehouse.table("pos_locations").draft(upserted)
        locations = drafts["pos_locations"].rows
    validated |= _validate_orders_by_step(raw, locations, orders, steps)
    order_dfs = (
        upsert_orders(orders, filter_accepted(validated["orders"]), now)
        if "orders" in steps
        else [orders]
    )
    if "metadata" in steps:
        order_dfs = refresh_metadata(
            order_dfs, filter_accepted(validated["metadata"]), raw, now
        )
    if "orders" in steps or "metadata" in steps:
        updated_tables["pos_orders"] = union_all(order_dfs)
    if "order_items" in steps:
        catalog = warehouse.read("item_catalog")
        menu = warehouse.read_or_empty("square_catalog")
        lines = read_existing("pos_order_items")
        incoming = filter_accepted(validated["order_items"])
        updated_tables["pos_order_items"] = upsert_lines(
            lines, incoming, catalog, build_price_list(menu), now
        )

    return commit_all(
        drafts
        | warehouse.draft_all(
            updated_tables
            | _build_quarantine_and_report(validated, read_existing("quarantine"))
        )
    )
