"""Streaming sales aggregates and alerts computed from cleaned orders.

Orders may include a ``weight`` column, where -1 retracts values superseded by a later load.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.functions.clock import utc_hour_start
from tillbook.model import COMPLETED, LOST_STATUSES, ORDER_KEY
from tillbook.operators.merging import latest_per_key
from tillbook.plans.facts import read_sites, sum_where
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.live_table import LiveTableSpec, LiveTable
from tillbook.streaming.running import (
    REPLAY_BATCHES,
    StreamingJob,
    cached,
    start,
    create_stateful_session,
    stream_table,
    weighted_changes,
    with_weight,
)

_SALE_DEDUP_KEY = [*ORDER_KEY, "location_id", "created_at", "total_amount"]
_OUTCOME_COLUMNS = ["location_id", "created_at", "status", "total_amount"]
_HOURLY_COLUMNS = {
    "location_name": "string",
    "hour_start": "timestamp",
    "order_count": "bigint",
    "revenue": "bigint",
}
_ALERT_COLUMNS = {
    "location_id": "string",
    "window_start": "timestamp",
    "account_id": "string",
    "order_count": "bigint",
    "lost_orders": "bigint",
    "lost_amount": "bigint",
    "standing": "boolean",
}


def _merge_hourly_sales(rows: DataFrame) -> DataFrame:
    agg_exprs = alias_columns(
        order_count=F.sum("order_count"), revenue=F.sum("revenue")
    )
    return (
        rows.groupBy("location_name", "hour_start")
        .agg(*agg_exprs)
        .filter("order_count != 0")
    )


def _get_active_alerts(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["window_start", "location_id"], ["batch_no"]).filter(
        "standing"
    )


HOURLY_SALES = LiveTableSpec("hourly_sales", _HOURLY_COLUMNS, _merge_hourly_sales)
CANCELLATION_ALERTS = LiveTableSpec(
    "cancellation_alerts", _ALERT_COLUMNS, _get_active_alerts
)


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires the 'update' output mode.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle.
    In a streaming query, ``current_timestamp`` is the micro-batch timestamp, even when the batch is retried.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
    )


def aggregate_hourly_sales(
    sales_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingJob:
    """Maintain ``hourly_sales`` by site and UTC hour from completed orders that include ``location_name``.

    Reloaded orders are deduplicated regardless of how late they arrive.
    """
    hourly_table = LiveTable(warehouse, HOURLY_SALES)
    agg_exprs = alias_columns(
        order_count=F.sum("weight"),
        revenue=F.sum(F.col("weight") * F.col("total_amount")),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            by_hour = cached_df.groupBy(
                "location_name", utc_hour_start("created_at").alias("hour_start")
            )
            hourly_table.upsert(by_hour.agg(*agg_exprs), batch_id)

    changes_df = with_weight(sales_df).select(
        *_SALE_DEDUP_KEY, "location_name", "weight", *{"revision"} & {*sales_df.columns}
    )
    return start(
        _deduplicate_stream(changes_df),
        process_batch,
        [hourly_table],
        trigger_interval,
        output_mode="update",
    )


def stream_hourly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream stored orders, including changes from later loads, into a table of hourly sales per site."""
    warehouse = Warehouse(spark, output_dir, data_dir)

    def get_completed_orders_with_sites(orders_df: DataFrame) -> DataFrame:
        completed_df = orders_df.filter(F.col("status") == COMPLETED).select(
            *_SALE_DEDUP_KEY
        )
        return completed_df.join(
            read_sites(orders_df.sparkSession, data_dir), "location_id"
        )

    sales_df = stream_table(
        warehouse,
        "pos_orders",
        get_completed_orders_with_sites,
        "sales_inbox",
        batches,
        create_stateful_session(warehouse.read("pos_orders")),
        news=lambda rows, inbox: weighted_changes(rows.distinct(), inbox),
        also_reads=["pos_locations"],
    )
    return aggregate_hourly_sales(sales_df, warehouse).finish()


def monitor_cancellations(
    orders_df: DataFrame,
    locations_df: DataFrame,
    warehouse: Warehouse,
    min_lost_orders: int = 2,
    min_lost_ratio: float = 0.25,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Maintain ``cancellation_alerts`` for six-hour windows in which a location meets both lost-order thresholds.

    Windows slide every three hours. Late or corrected orders can retract an alert, so any window that has ever reached
    ``min_lost_orders`` keeps emitting updates, and its latest counts determine whether the alert is active.
    """
    alerts_table = LiveTable(warehouse, CANCELLATION_ALERTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            alerts_table.upsert(
                cached_df.join(
                    locations_df.select("location_id", "account_id"), "location_id"
                ),
                batch_id,
            )

    is_lost = F.col("status").isin(*LOST_STATUSES)
    weight = F.col("weight")
    agg_exprs = alias_columns(
        order_count=F.sum(weight),
        lost_orders=sum_where(is_lost, "weight"),
        lost_amount=sum_where(is_lost, "weighted_amount"),
        ever_lost=sum_where(is_lost & (weight > 0), "weight"),
    )
    is_active = (F.col("lost_orders") >= min_lost_orders) & (
        F.try_divide("lost_orders", "order_count") >= min_lost_ratio
    )
    windowed_df = (
        with_weight(orders_df)
        .withColumn("weighted_amount", weight * F.col("total_amount"))
        .groupBy("location_id", F.window("created_at", "6 hours", "3 hours"))
        .agg(*agg_exprs)
        .filter(F.col("ever_lost") >= min_lost_orders)
        .withColumns({"window_start": F.col("window.start"), "standing": is_active})
    )
    return start(
        windowed_df,
        process_batch,
        [alerts_table],
        trigger_interval,
        output_mode="update",
    )


def stream_cancellation_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
    min_lost_orders: int = 2,
    min_lost_ratio: float = 0.25,
) -> DataFrame:
    """Stream stored orders into a table of alerts for spikes in cancelled, voided or deleted orders."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    orders_df = stream_table(
        warehouse,
        "pos_orders",
        lambda rows: rows.select(*_OUTCOME_COLUMNS),
        "outcomes_inbox",
        batches,
        create_stateful_session(warehouse.read("pos_orders")),
        news=weighted_changes,
    )
    alerts_df = monitor_cancellations(
        orders_df,
        warehouse.read("pos_locations"),
        warehouse,
        min_lost_orders,
        min_lost_ratio,
    ).finish()
    return alerts_df.drop("standing")
