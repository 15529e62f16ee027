"""Match streamed Square orders to their payments, regardless of which arrives first.

A stream-stream join would emit every pair of order and payment versions and, without a watermark,
keep them all in state. Instead, each micro-batch appends to an arrival log, and a sweep-line
algorithm counts the matches without materializing the pairs.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero, make_struct
from tillbook.functions.json_values import TEXT
from tillbook.operators.rows import parse_valid_documents, union_all
from tillbook.plans.documents import all_versions
from tillbook.sources.channels import square
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.live_table import LiveTableSpec, LiveTable
from tillbook.streaming.running import REPLAY_BATCHES, StreamingJob, start, stream_table

MAX_GAP = timedelta(hours=24)

_MICROS_PER_MINUTE = 60_000_000
_ARRIVAL_COLUMNS = {
    "source_order_id": "string",
    "payment_id": "string",
    "micros": "bigint",
    "copies": "bigint",
}
_MATCH_COLUMNS = {
    "source_order_id": "string",
    "payment_id": "string",
    "matched_at": "timestamp",
    "meetings": "bigint",
}


def _filter_square_rows(raw: DataFrame) -> DataFrame:
    return raw.filter(F.col("source_name") == square.CHANNEL.name)


def _extract_arrivals(raw: DataFrame) -> DataFrame:
    """Return the arrival time of each parseable order or payment version. ``payment_id`` is null for orders."""
    versions_df = all_versions(_filter_square_rows(raw), "order", "payment")
    is_payment = F.col("entity_type") == "payment"
    entity_id = F.col("source_entity_id")
    return (
        parse_valid_documents(versions_df, "data", {"order_id": TEXT})
        .select(
            F.when(is_payment, F.col("document.order_id"))
            .otherwise(entity_id)
            .alias("source_order_id"),
            F.when(is_payment, entity_id).alias("payment_id"),
            F.unix_micros("landed_at").alias("micros"),
        )
        .filter(F.col("source_order_id").isNotNull())
    )


def _merge_matches(rows: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        matched_at=F.min("matched_at"), meetings=F.sum("meetings")
    )
    return rows.groupBy("source_order_id", "payment_id").agg(*aggregates)


ORDER_PAYMENTS = LiveTableSpec("order_payments", _MATCH_COLUMNS, _merge_matches)
_ARRIVALS = LiveTableSpec("order_payment_sightings", _ARRIVAL_COLUMNS)


def _build_event_timeline(arrivals_df: DataFrame, gap_micros: int) -> DataFrame:
    """Convert arrivals to events at a ``time``: either a payment or a ``change`` in the number of open order intervals.

    Each order arrival defines an interval from ``gap_micros`` before it to ``gap_micros`` after it, inclusive.
    """
    interval_bounds_expr = f"stack(2, micros - {gap_micros}, copies, micros + {gap_micros + 1}, -copies) AS (time, change)"
    orders_df = arrivals_df.filter("payment_id IS NULL").selectExpr(
        "source_order_id", "fresh", interval_bounds_expr
    )
    payments_df = arrivals_df.filter("payment_id IS NOT NULL").withColumnRenamed(
        "micros", "time"
    )
    return union_all([payments_df, orders_df]).selectExpr(
        "*",
        f"time div {_MICROS_PER_MINUTE} AS minute",
        "IF(fresh, change, 0) AS fresh_change",
        "IF(change < 0, time, NULL) AS closing",
    )


def _compute_sweep_state(partition_keys: list[str], sort_keys: list[str]) -> Column:
    """Return a struct of the open interval counts before each row and the earliest interval end after it."""
    window = Window.partitionBy(*partition_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding = window.orderBy(*sort_keys)
    following = window.orderBy(*map(F.desc, sort_keys))
    return make_struct(
        open=null_to_zero(F.sum("change").over(preceding)),
        open_fresh=null_to_zero(F.sum("fresh_change").over(preceding)),
        closing=F.min("closing").over(following),
    )


def find_new_matches(arrivals_df: DataFrame, gap_micros: int) -> DataFrame:
    """Count, per order and payment, the arrival pairs within ``gap_micros`` where at least one side is ``fresh``.

    Running sums over the timeline give the number of order intervals open at each payment. Intervals
    close in the order they open, so the earliest open one closes next. The sweep runs within each
    minute and then across the per-minute totals, which reduces skew from frequently resent orders.
    """
    events_df = _build_event_timeline(arrivals_df, gap_micros)
    bucket_keys = ["source_order_id", "minute"]
    bucket_state_df = (
        events_df.groupBy(*bucket_keys)
        .agg(
            *alias_columns(
                change=F.sum("change"),
                fresh_change=F.sum("fresh_change"),
                closing=F.min("closing"),
            )
        )
        .select(
            *bucket_keys,
            _compute_sweep_state(["source_order_id"], ["minute"]).alias("far"),
        )
    )
    match_counts_df = (
        events_df.withColumn(
            "near", _compute_sweep_state(bucket_keys, ["time", "payment_id"])
        )
        .filter("payment_id IS NOT NULL")
        .join(bucket_state_df, bucket_keys)
        .selectExpr(
            "source_order_id",
            "payment_id",
            f"timestamp_micros(greatest(time, least(near.closing, far.closing) - {gap_micros + 1})) AS matched_at",
            "copies * IF(fresh, near.open + far.open, near.open_fresh + far.open_fresh) AS meetings",
        )
    )
    return _merge_matches(match_counts_df.filter("meetings > 0"))


def match_payments(
    raw: DataFrame,
    warehouse: Warehouse,
    max_gap: timedelta = MAX_GAP,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert into ``order_payments`` when, and how often, each payment arrived within ``max_gap`` of its order."""
    gap_micros = max_gap // timedelta(microseconds=1)
    matches_table = LiveTable(warehouse, ORDER_PAYMENTS)
    arrival_log = LiveTable(warehouse, _ARRIVALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = arrival_log.upsert(
            batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("copies")),
            batch_id,
        )
        start_micros, end_micros = new_df.agg(
            F.min("micros") - gap_micros, F.max("micros") + gap_micros
        ).first()
        previous_df = (
            arrival_log.rows(before=batch_id)
            .filter(F.col("micros").between(start_micros, end_micros))
            .join(
                new_df.select("source_order_id").distinct(),
                "source_order_id",
                "left_semi",
            )
        )
        arrivals_df = union_all(
            [
                new_df.withColumn("fresh", F.lit(True)),
                previous_df.withColumn("fresh", F.lit(False)),
            ]
        )
        matches_table.upsert(find_new_matches(arrivals_df, gap_micros), batch_id)

    return start(_extract_arrivals(raw), process_batch, [matches_table], interval)


def stream_order_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream raw Square rows into a table of orders and payments that arrived within 24 hours of each other."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    raw_df = stream_table(
        warehouse, "raw_data", _filter_square_rows, "square_inbox", batches
    )
    return match_payments(raw_df, warehouse).finish()
