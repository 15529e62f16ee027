"""Read-only previews of the records that a load would accept from each channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import ORDER_KEY
from tillbook.plans.catalog.menu import build_price_list
from tillbook.plans.documents import latest_versions, parse_document_parts
from tillbook.plans.load import conform
from tillbook.sources.channels.layout import DETAIL_TYPES
from tillbook.sources.warehouse import read_table


def _read_validated_orders(
    spark: SparkSession, data_dir: str, source: str, *extra_parts: str
) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_data").filter(F.col("source_name") == source)
    orders = parse_document_parts(
        latest_versions(raw, "order"), "header", *extra_parts, sources=[source]
    )
    return conform.validate_orders(orders, read_table(spark, data_dir, "pos_locations"))


def _preview_orders(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    orders = conform.filter_accepted(_read_validated_orders(spark, data_dir, source))
    return orders.select(
        "source_order_id", "source_location_id", *conform.ORDER_VALUE_COLUMNS
    )


def _preview_items(
    spark: SparkSession, data_dir: str, source: str, price_list: DataFrame | None = None
) -> DataFrame:
    orders = conform.filter_accepted(
        conform.judge_lines(_read_validated_orders(spark, data_dir, source, "lines"))
    )
    catalog = read_table(spark, data_dir, "item_catalog")
    lines = conform.explode_order_lines(
        orders.select(*ORDER_KEY, "lines"), catalog, price_list
    )
    return lines.select(
        "source_order_id",
        "line_no",
        "source_order_item_id",
        *conform.LINE_VALUE_COLUMNS
    )


def conform_doordash_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted DoorDash orders in the common schema."""
    return _preview_orders(spark, data_dir, "doordash")


def conform_square_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted Square orders in the common schema, with the subtotal summed from their lines."""
    return _preview_orders(spark, data_dir, "square")


def conform_toast_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accepted Toast orders in the common schema, with amounts summed across split checks."""
    return _preview_orders(spark, data_dir, "toast")


def conform_doordash_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of accepted DoorDash orders, with item names from the curated catalog."""
    return _preview_items(spark, data_dir, "doordash")


def conform_square_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of accepted Square orders, with unit prices from the menu export."""
    return _preview_items(
        spark,
        data_dir,
        "square",
        build_price_list(read_table(spark, data_dir, "square_catalog")),
    )


def conform_toast_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selections of accepted Toast orders as lines, with unit prices derived from their totals."""
    return _preview_items(spark, data_dir, "toast")


def order_metadata_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fees, times, flags and payment details of every parseable order as typed columns."""
    raw = read_table(spark, data_dir, "raw_data")
    orders = (
        parse_document_parts(latest_versions(raw, "order"), "details")
        .filter(F.col("unreadable").isNull())
        .select(
            "source_name", F.col("source_entity_id").alias("source_order_id"), "details"
        )
    )
    return conform.with_metadata_fields(orders, raw).select(*ORDER_KEY, *DETAIL_TYPES)
