"""Shared readers and aggregations for reports on orders, order lines and sites.

A sale is an order with status 'completed'. A site is identified by location name, because each
channel has its own location record for the same restaurant.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero
from tillbook.functions.clock import is_iana_zone
from tillbook.model import COMPLETED
from tillbook.sources.warehouse import DateRange, read_table


def read_completed_orders(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read completed orders, including those at unknown locations, optionally within a UTC date range."""
    return read_table(spark, data_dir, "pos_orders", date_range).filter(
        F.col("status") == COMPLETED
    )


def read_sites(spark: SparkSession, data_dir: str, *columns: Column | str) -> DataFrame:
    """Read each location's id and site name, plus the given columns."""
    locations = read_table(spark, data_dir, "pos_locations")
    return locations.select(
        "location_id", F.col("name").alias("location_name"), *columns
    )


def read_sold_lines(
    spark: SparkSession, data_dir: str, *order_columns: str
) -> DataFrame:
    """Read the lines of completed orders, plus the given order columns."""
    orders = read_completed_orders(spark, data_dir).select("order_id", *order_columns)
    return read_table(spark, data_dir, "pos_order_items").join(orders, "order_id")


def read_sold_lines_for_locations(
    spark: SparkSession, data_dir: str, locations: DataFrame
) -> DataFrame:
    """Read the lines of completed orders at the given locations, including the location columns."""
    orders = (
        read_completed_orders(spark, data_dir)
        .select("order_id", "location_id")
        .join(locations, "location_id")
    )
    return read_table(spark, data_dir, "pos_order_items").join(orders, "order_id")


def read_orders_with_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read completed orders with their site and ``local_time``, the local wall-clock time stored as a UTC timestamp.

    ``fallback`` flags orders that remain in UTC because their location has no valid time zone.
    """
    is_valid_zone = is_iana_zone(spark, "timezone")
    zones = read_sites(
        spark,
        data_dir,
        *alias_columns(
            fallback=~is_valid_zone,
            zone=F.when(is_valid_zone, F.col("timezone")).otherwise("UTC"),
        )
    )
    orders = read_completed_orders(spark, data_dir).join(zones, "location_id")
    return orders.withColumn(
        "local_time", F.from_utc_timestamp("created_at", F.col("zone"))
    )


def site_name_contains(text: str) -> Column:
    """Check whether the site name contains ``text``, ignoring case."""
    return F.lower("location_name").contains(text.lower())


def sum_where(condition: Column, amount_column: str = "total_amount") -> Column:
    """Sum ``amount_column`` over the rows matching ``condition``, returning 0 if none match."""
    return null_to_zero(F.sum(F.when(condition, F.col(amount_column))))


def order_totals() -> dict[str, Column]:
    """Return the order count and revenue aggregates used by most order reports."""
    return {"order_count": F.count("*"), "revenue": F.sum("total_amount")}


def line_totals() -> dict[str, Column]:
    """Return the units and revenue aggregates used by most product reports."""
    return {"units": F.sum("quantity"), "revenue": F.sum("total_price")}


def sum_by_site(
    orders: DataFrame,
    locations: DataFrame,
    measures: Mapping[str, Column],
    **group_by: Column
) -> DataFrame:
    """Aggregate additive order measures by ``group_by`` and all columns of ``locations`` except ``location_id``.

    Orders are pre-aggregated per location before the join. This avoids join skew from high-volume
    locations, whether or not ``locations`` is small enough to broadcast.
    """
    per_location = orders.groupBy("location_id", *alias_columns(**group_by)).agg(
        *alias_columns(**measures)
    )
    site_columns = [name for name in locations.columns if name != "location_id"]
    return (
        per_location.join(locations, "location_id")
        .groupBy(*site_columns, *group_by)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
