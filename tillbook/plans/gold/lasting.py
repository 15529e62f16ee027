"""Views that persist across Spark sessions.

View definitions are stored alongside the tables; no rows are materialized. Any process can open the views given only
the warehouse directory, and sees the latest committed version of each table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.rows import values_to_df
from tillbook.plans.gold.views import CLEAN_TABLES, build_views, register_temp_views
from tillbook.plans.load.run import run_load
from tillbook.session import clone_session
from tillbook.sources.folders import stage
from tillbook.sources.warehouse import Warehouse, read_table

_DEFINITIONS_TABLE = "view_definitions"
_DAILY_TOTALS_SQL = """
    SELECT location_name, source_name, DATE(created_at) AS order_date, count(*) AS order_count,
           sum(total_amount) AS total_amount, count_if(payment_type = 'CARD') AS card_orders,
           coalesce(sum(line_count), 0) AS line_count, coalesce(sum(line_total), 0) AS line_total
    FROM ai_orders LEFT JOIN (
        SELECT order_id, count(*) AS line_count, sum(total_price) AS line_total FROM ai_order_items GROUP BY order_id
    ) USING (order_id)
    GROUP BY ALL
"""


def save_view_definitions(
    warehouse: Warehouse, promoted_keys: Sequence[str] = ()
) -> DataFrame:
    """Overwrite both view definitions, recording which metadata keys are promoted to columns."""
    views = values_to_df(warehouse.spark, "view_name", ["ai_orders", "ai_order_items"])
    keys_column = F.when(
        F.col("view_name") == "ai_orders",
        F.lit(list(promoted_keys)).cast("array<string>"),
    )
    return warehouse.replace(
        _DEFINITIONS_TABLE, views.withColumn("promoted_keys", keys_column)
    )


def register_published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the published views as temp views over the latest committed data and return their definitions."""
    definitions = read_table(spark, data_dir, _DEFINITIONS_TABLE)
    promoted_keys = (
        definitions.filter(F.col("view_name") == "ai_orders").first().promoted_keys
    )
    register_temp_views(
        build_views(
            {name: read_table(spark, data_dir, name) for name in CLEAN_TABLES},
            promoted_keys,
        )
    )
    return definitions


def _daily_totals_in_new_session(
    spark: SparkSession, data_dir: str, stage_name: str
) -> DataFrame:
    reader_session = clone_session(spark, {"spark.sql.session.timeZone": "UTC"})
    register_published_views(reader_session, data_dir)
    return stage(
        reader_session.sql(_DAILY_TOTALS_SQL).select(
            F.lit(stage_name).alias("stage"), "*"
        )
    )


def publish_lasting_views(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both views over copies of the clean tables, and query them from new sessions before and after a load.

    Returns totals per site, source and day, with ``stage`` set to 'published' (before) or 'loaded' (after). Tables
    that already exist in the output directory are not copied again.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    if missing_tables := [
        name for name in CLEAN_TABLES if not warehouse.table(name).versions()
    ]:
        warehouse.replace_all({name: warehouse.read(name) for name in missing_tables})
    save_view_definitions(warehouse)
    totals_before_load = _daily_totals_in_new_session(
        spark, warehouse.root, "published"
    )
    run_load(warehouse)
    return totals_before_load.unionByName(
        _daily_totals_in_new_session(spark, warehouse.root, "loaded")
    )
