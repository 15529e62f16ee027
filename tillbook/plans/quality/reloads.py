"""Deduplication of orders that were loaded more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero
from tillbook.model import ORDER_KEY
from tillbook.operators.merging import latest_per_key
from tillbook.sources.folders import stage
from tillbook.sources.warehouse import Warehouse


def dedupe_reloaded_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Keep the latest load of each source order, delete duplicates and their lines, and report what was removed.

    Order lines are committed first, so a failure between the two commits leaves no orphaned lines.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    orders = warehouse.read("pos_orders")
    lines = warehouse.read("pos_order_items")
    order_versions = orders.join(
        lines.groupBy("order_id").count(), "order_id", "left"
    ).select(
        *ORDER_KEY,
        "record_created_at",
        "order_id",
        "total_amount",
        null_to_zero("count").alias("kept_lines"),
    )
    aggregates = alias_columns(
        copies=F.count("*"),
        all_lines=F.sum("kept_lines"),
        all_amounts=F.sum("total_amount"),
    )
    latest_orders = latest_per_key(
        order_versions, ORDER_KEY, ["record_created_at", "order_id"], *aggregates
    ).select(
        *ORDER_KEY,
        "order_id",
        "kept_lines",
        *alias_columns(
            removed_orders=F.col("copies") - 1,
            removed_lines=F.col("all_lines") - F.col("kept_lines"),
            removed_amount=F.col("all_amounts") - F.col("total_amount"),
        ),
    )
    report = warehouse.replace("reload_report", latest_orders)

    reloaded = report.filter(F.col("removed_orders") > 0).select(
        *ORDER_KEY, F.col("order_id").alias("survivor_id")
    )
    duplicates = orders.join(reloaded, ORDER_KEY).filter(
        F.col("order_id") != F.col("survivor_id")
    )
    # Stage the IDs so Spark knows their size and, if small, can filter both tables without shuffling them.
    duplicate_ids = stage(duplicates.select("order_id"))
    warehouse.replace_all(
        {
            name: df.join(duplicate_ids, "order_id", "left_anti").select(*df.columns)
            for name, df in (("pos_order_items", lines), ("pos_orders", orders))
        }
    )
    return report
