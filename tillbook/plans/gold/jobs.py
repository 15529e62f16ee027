"""Jobs that publish the gold views, including the end-to-end pipeline from export files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero
from tillbook.functions.clock import utc_date
from tillbook.model import COMPLETED, UNKNOWN_CATEGORY
from tillbook.plans.extract.jobs import extract, restore_landing_dir
from tillbook.plans.gold import views
from tillbook.plans.load.run import UNASSIGNED_ACCOUNT, run_load
from tillbook.sources.landing import read_exports
from tillbook.sources.warehouse import Warehouse, read_table


def gold_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the denormalized orders view ``ai_orders``."""
    view = views.orders_view(
        read_table(spark, data_dir, "pos_orders"),
        read_table(spark, data_dir, "pos_locations"),
    )
    views.register_temp_views({"ai_orders": view})
    return view


def gold_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the denormalized order lines view ``ai_order_items``."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("pos_order_items", "pos_orders", "pos_locations")
    ]
    view = views.order_items_view(*tables)
    views.register_temp_views({"ai_order_items": view})
    return view


def daily_sales(ai_orders: DataFrame, ai_order_items: DataFrame) -> DataFrame:
    """Aggregate completed orders by UTC day, site and source, with units sold and unknown-category line counts."""
    keys = ["order_date", "location_name", "source_name"]
    daily_orders = (
        ai_orders.filter(F.col("status") == COMPLETED)
        .withColumn("order_date", utc_date("created_at"))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                order_count=F.count("*"),
                revenue=F.sum("total_amount"),
                card_revenue=null_to_zero(
                    F.sum(
                        F.when(F.col("payment_type") == "CARD", F.col("total_amount"))
                    )
                ),
            )
        )
    )
    daily_lines = (
        ai_order_items.filter(F.col("order_status") == COMPLETED)
        .withColumn("order_date", utc_date("order_created_at"))
        .groupBy(*keys)
        .agg(
            *alias_columns(
                units=F.sum("quantity"),
                unknown_lines=F.count_if(F.col("category") == UNKNOWN_CATEGORY),
            )
        )
    )
    return daily_orders.join(daily_lines, keys, "left").fillna(
        0, ["units", "unknown_lines"]
    )


def landing_to_gold(
    warehouse: Warehouse,
    landing_dir: str,
    account_id: str = UNASSIGNED_ACCOUNT,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Extract and load the files in ``landing_dir``, register both gold views and return daily sales."""
    extract(warehouse, read_exports(warehouse.spark, landing_dir), archive=archive)
    gold_views = views.build_views(run_load(warehouse, account_id=account_id))
    views.register_temp_views(gold_views)
    return daily_sales(gold_views["ai_orders"], gold_views["ai_order_items"])


def feeds_to_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    account_id: str = UNASSIGNED_ACCOUNT,
) -> DataFrame:
    """Build a warehouse using only the export files and the two catalogs, and return its daily sales.

    Reads files from ``landing_dir`` if given, otherwise from the archive in ``data_dir``.
    """
    warehouse = Warehouse(
        spark, output_dir, data_dir, seeded=("item_catalog", "square_catalog")
    )
    archive = None if landing_dir else read_table(spark, data_dir, "feed_files")
    return landing_to_gold(
        warehouse,
        landing_dir or restore_landing_dir(spark, data_dir),
        account_id,
        archive,
    )
