"""Chart datasets with one row per data point and one column per series. Monetary amounts are in dollars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero
from tillbook.functions.clock import utc_date
from tillbook.functions.money import dollars
from tillbook.model import COMPLETED, FULFILLMENT_METHODS, LOST_STATUSES, SOURCES
from tillbook.operators.filling import fill_missing_days
from tillbook.operators.ranking import with_row_number
from tillbook.plans.facts import (
    read_completed_orders,
    order_totals,
    read_sites,
    sum_by_site,
    sum_where,
)
from tillbook.sources.warehouse import read_table

SCORECARD_LABELS = {
    "row_no": "#",
    "location_name": "Site",
    "order_count": "Orders",
    "lost_orders": "Lost orders",
    "revenue_dollars": "Revenue ($)",
    "tip_dollars": "Tips ($)",
    "average_minutes": "Average minutes",
}
_MICROS_PER_MINUTE = 60_000_000


def table_columns(df: DataFrame) -> list[dict[str, str]]:
    """Return a table chart's ``columns`` setting: the key and display label of each column, in order."""
    return [
        {"key": field.name, "label": field.metadata.get("label", field.name)}
        for field in df.schema
    ]


def chart_grouped_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per site, with one series per channel."""
    orders = read_completed_orders(spark, data_dir).filter(
        F.col("source_name").isin(*SOURCES)
    )
    series = {source: sum_where(F.col("source_name") == source) for source in SOURCES}
    return sum_by_site(orders, read_sites(spark, data_dir), series).withColumns(
        {name: dollars(name) for name in series}
    )


def chart_multi_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per account and UTC day, with missing days filled and one series per fulfillment method."""
    method = F.col("fulfillment_method")
    series = {
        **{name.lower(): sum_where(method == name) for name in FULFILLMENT_METHODS},
        "other_methods": sum_where(~method.isin(*FULFILLMENT_METHODS)),
    }
    location_accounts = read_table(spark, data_dir, "pos_locations").select(
        "location_id", "account_id"
    )
    daily = sum_by_site(
        read_completed_orders(spark, data_dir),
        location_accounts,
        series,
        order_date=utc_date("created_at"),
    )
    return fill_missing_days(daily, "order_date", ["account_id"]).withColumns(
        {name: dollars(name) for name in series}
    )


def chart_revenue_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per site and UTC week, with the percent change from the previous calendar week."""
    week = F.trunc(utc_date("created_at"), "week")
    weekly = sum_by_site(
        read_completed_orders(spark, data_dir),
        read_sites(spark, data_dir),
        order_totals(),
        week_start=week,
    )
    previous_week_window = (
        Window.partitionBy("location_name")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    revenue = F.col("revenue")
    previous_revenue = F.col("previous")
    return weekly.withColumn(
        "previous", null_to_zero(F.sum(revenue).over(previous_week_window))
    ).select(
        "location_name",
        "week_start",
        *alias_columns(
            value_dollars=dollars(revenue),
            previous_dollars=dollars(previous_revenue),
            change_percent=F.when(
                previous_revenue > 0,
                (revenue - previous_revenue) * 100.0 / previous_revenue,
            ),
        ),
    )


def chart_location_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a scorecard of all sites, ranked by revenue. Use ``table_columns`` to get its keys and labels."""
    is_completed = F.col("status") == COMPLETED
    has_duration = is_completed & (F.col("closed_at") >= F.col("created_at"))
    duration_micros = F.when(
        has_duration, F.unix_micros("closed_at") - F.unix_micros("created_at")
    ).cast("decimal(20,0)")
    measures = {
        "order_count": F.count("*"),
        "lost_orders": F.count_if(F.col("status").isin(*LOST_STATUSES)),
        "revenue": sum_where(is_completed),
        "tips": sum_where(is_completed, "tip_amount"),
        "micros": F.sum(duration_micros),
        "timed_orders": F.count_if(has_duration),
    }
    totals = sum_by_site(
        read_table(spark, data_dir, "pos_orders"), read_sites(spark, data_dir), measures
    )
    scorecard = with_row_number(
        totals, [F.desc("revenue"), "location_name"], "row_no"
    ).withColumns(
        {
            "revenue_dollars": dollars("revenue"),
            "tip_dollars": dollars("tips"),
            "average_minutes": F.try_divide(
                F.col("micros").cast("double"), "timed_orders"
            )
            / _MICROS_PER_MINUTE,
        }
    )
    labeled_columns = (
        F.col(key).alias(key, metadata={"label": label})
        for key, label in SCORECARD_LABELS.items()
    )
    return scorecard.select(*labeled_columns)
