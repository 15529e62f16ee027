"""Sales reports by channel, fulfillment method and payment type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_empty, null_to_zero
from tillbook.functions.clock import utc_date
from tillbook.functions.json_values import AMOUNT, TEXT, integer
from tillbook.functions.money import dollars, whole_percent
from tillbook.operators.filling import zero_fill
from tillbook.operators.ranking import rank_descending
from tillbook.operators.rows import with_json_fields
from tillbook.plans.facts import (
    read_completed_orders,
    order_totals,
    read_sites,
    sum_by_site,
    sum_where,
)
from tillbook.sources.channels import doordash


def delivery_vs_dine_in(
    spark: SparkSession, data_dir: str, methods: Sequence[str] = ("DELIVERY", "DINE_IN")
) -> DataFrame:
    """Return order count, revenue, tips and share of combined revenue for the given fulfillment methods."""
    orders = read_completed_orders(spark, data_dir).filter(
        F.col("fulfillment_method").isin(*methods)
    )
    totals = orders.groupBy("fulfillment_method").agg(
        *alias_columns(**order_totals(), tip_amount=F.sum("tip_amount"))
    )
    filled = zero_fill(totals, "fulfillment_method", methods)
    collected = filled.agg(
        *alias_columns(methods=F.collect_list(F.struct("*")), together=F.sum("revenue"))
    )
    return collected.select(F.inline("methods"), "together").select(
        *filled.columns, F.try_divide("revenue", "together").alias("revenue_share")
    )


def channel_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's revenue and its share as a whole percentage, for use in a pie chart."""
    totals = (
        read_completed_orders(spark, data_dir)
        .groupBy("source_name")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return totals.withColumn("overall", totals.agg(F.sum("revenue")).scalar()).select(
        *totals.columns,
        *alias_columns(
            revenue_dollars=dollars("revenue"),
            share_percent=whole_percent(F.col("revenue"), F.col("overall")),
        ),
    )


def average_order_value_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per channel, in cents."""
    totals = (
        read_completed_orders(spark, data_dir)
        .groupBy("source_name")
        .agg(*alias_columns(**order_totals()))
    )
    return totals.withColumn(
        "average_order_value", F.col("revenue") / F.col("order_count")
    )


def payment_method_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payment types by order count. Orders with no payment type are grouped under '' and left unranked."""
    orders = with_json_fields(
        read_completed_orders(spark, data_dir), "metadata", {"payment_type": TEXT}
    )
    totals = orders.groupBy(
        null_to_empty("fields.payment_type").alias("payment_type")
    ).agg(*alias_columns(**order_totals()))
    rank_input = totals.withColumn(
        "ranked_orders", F.when(F.col("payment_type") != "", F.col("order_count"))
    )
    return rank_descending(rank_input, "ranked_orders", "popularity_rank").select(
        *totals.columns, "popularity_rank"
    )


def delivery_fee_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DoorDash fees, payouts and commission rate per site and UTC month."""
    deliveries = read_completed_orders(spark, data_dir).filter(
        F.col("source_name") == doordash.CHANNEL.name
    )
    orders = with_json_fields(
        deliveries, "metadata", dict.fromkeys(doordash.FEE_FIELDS, AMOUNT)
    ).withColumns({fee: integer(F.col(f"fields.{fee}")) for fee in doordash.FEE_FIELDS})
    measures = {
        "order_count": F.count("*"),
        **{fee: null_to_zero(F.sum(fee)) for fee in doordash.FEE_FIELDS},
        "commissioned": sum_where(F.col("commission").isNotNull(), "subtotal"),
    }
    month = F.trunc(utc_date("created_at"), "month")
    monthly = sum_by_site(
        orders, read_sites(spark, data_dir), measures, month_start=month
    )
    return monthly.withColumn(
        "commission_rate", F.try_divide("commission", "commissioned")
    ).drop("commissioned")
