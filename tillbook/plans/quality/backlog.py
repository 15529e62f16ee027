"""Freshness of the clean orders table relative to the raw table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import first_matching_label, alias_columns, null_to_zero
from tillbook.model import COMPLETED, ORDER_KEY
from tillbook.plans.documents import latest_versions, parse_document_parts
from tillbook.plans.load import conform
from tillbook.plans.load.run import UNASSIGNED_ACCOUNT
from tillbook.plans.load.steps import upsert_locations
from tillbook.sources.warehouse import read_table


def _revenue(struct_name: str) -> Column:
    return F.when(
        F.col(f"{struct_name}.status") == COMPLETED,
        F.col(f"{struct_name}.total_amount"),
    ).otherwise(0)


def load_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders per source that are 'current', 'stale' or 'missing' in the orders table, or 'rejected'.

    ``revenue_change`` is the change in reported revenue, in cents, that a full load would cause, given
    that it upserts raw locations first and updates every duplicate of an order. Immediately after a load
    every order is current or rejected, which confirms that reports reconcile with the raw data.
    """
    raw, orders, locations = (
        read_table(spark, data_dir, name)
        for name in ("raw_data", "pos_orders", "pos_locations")
    )
    incoming_locations = conform.filter_accepted(conform.validate_locations(raw))
    locations = upsert_locations(
        locations, incoming_locations, UNASSIGNED_ACCOUNT, F.current_timestamp()
    )
    order_values = F.struct("location_id", *conform.ORDER_VALUE_COLUMNS)
    headers = parse_document_parts(latest_versions(raw, "order"), "header")
    incoming_orders = conform.validate_orders(headers, locations).withColumn(
        "sent", order_values
    )
    measures = alias_columns(
        copies=F.count("*"),
        revenue=F.sum(_revenue("stored")),
        least=F.min("stored"),
        most=F.max("stored"),
    )
    existing_orders = (
        orders.withColumn("stored", order_values).groupBy(*ORDER_KEY).agg(*measures)
    )
    is_rejected = F.col("reason").isNotNull()
    is_stale = (F.col("sent") != F.col("least")) | (F.col("sent") != F.col("most"))
    state = first_matching_label(
        {"rejected": is_rejected, "missing": F.isnull("copies"), "stale": is_stale}
    ).otherwise("current")
    revenue_change = _revenue("sent") * F.ifnull("copies", F.lit(1)) - null_to_zero(
        "revenue"
    )
    return (
        incoming_orders.join(existing_orders, ORDER_KEY, "left")
        .groupBy("source_name", state.alias("state"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.when(is_rejected, 0).otherwise(revenue_change)).alias(
                "revenue_change"
            ),
            F.min("landed_at").alias("oldest_landed_at"),
        )
    )
