"""Approximate reports built on mergeable sketches, whose size doesn't grow with a group's row count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import present
from tillbook.functions.clock import utc_date
from tillbook.plans.facts import read_completed_orders, read_sites, read_sold_lines
from tillbook.sources.warehouse import read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 2_000
_HLL_LG_K = 14
_MAX_TRACKED_ITEMS = 3_000


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per site and channel, with a rank error of at most 0.05 percent."""
    estimates = F.percentile_approx(
        "total_amount", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        read_completed_orders(spark, data_dir)
        .join(read_sites(spark, data_dir), "location_id")
        .groupBy("location_name", "source_name")
        .agg(
            F.count("*").alias("order_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and products per category, by UTC month and overall ('all').

    The standard error is under 1 percent. Overall counts come from merging the monthly HyperLogLog
    sketches, so order lines are scanned only once.
    """
    sketch_inputs = {
        "approx_orders": F.col("order_id"),
        "approx_items": present("item_name"),
    }
    monthly_sketches = (
        read_sold_lines(spark, data_dir, "created_at")
        .groupBy("category", F.trunc(utc_date("created_at"), "month").alias("month"))
        .agg(
            F.count("*").alias("line_count"),
            *(
                F.hll_sketch_agg(column, _HLL_LG_K).alias(name)
                for name, column in sketch_inputs.items()
            ),
        )
    )
    return (
        monthly_sketches.withColumn(
            "period_name",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("category", "period_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Return items on at least ``min_share`` of a channel's order lines, using one frequent-items sketch per channel.

    The sketch is sized for an error under a tenth of ``min_share``, and the threshold is lowered by
    that margin to avoid false negatives.
    """
    threshold = 0.9 * min_share
    max_items_tracked = math.ceil(_MAX_TRACKED_ITEMS * 0.01 / min_share)
    return (
        read_table(spark, data_dir, "pos_order_items")
        .filter(F.col("item_name") != "")
        .groupBy("source_name")
        .agg(
            F.count("*").alias("source_lines"),
            F.call_function(
                "approx_top_k",
                F.col("item_name"),
                F.lit(math.ceil(2 / threshold)),
                F.lit(max_items_tracked),
            ).alias("top"),
        )
        .select(
            "source_name",
            F.inline("top").alias("item_name", "approx_lines"),
            "source_lines",
        )
        .filter(F.col("approx_lines") >= F.col("source_lines") * threshold)
        .select("source_name", "item_name", "source_lines", "approx_lines")
    )
