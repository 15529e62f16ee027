"""Sales reports by site. Orders with an unknown location are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_empty, null_to_zero
from tillbook.functions.clock import utc_date, utc_hour
from tillbook.functions.money import dollars
from tillbook.operators.filling import zero_fill
from tillbook.plans.facts import (
    read_completed_orders,
    read_orders_with_local_time,
    site_name_contains,
    order_totals,
    read_sites,
    sum_by_site,
    sum_where,
)
from tillbook.sources.warehouse import read_table


def sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and units per site across all channels."""
    units = (
        read_table(spark, data_dir, "pos_order_items")
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("units"))
    )
    orders = read_completed_orders(spark, data_dir).join(units, "order_id", "left")
    totals = sum_by_site(
        orders,
        read_sites(spark, data_dir),
        {**order_totals(), "units": null_to_zero(F.sum("units"))},
    )
    revenue_dollars = dollars("revenue").alias("revenue_dollars")
    return totals.select(
        "location_name", "order_count", "revenue", revenue_dollars, "units"
    )


def downtown_vs_airport(
    spark: SparkSession, data_dir: str, groups: Sequence[str] = ("Downtown", "Airport")
) -> DataFrame:
    """Aggregate sales by the site name keywords in ``groups``. A site can match multiple groups."""
    matching_groups = F.array_compact(
        F.array(*(F.when(site_name_contains(group), group) for group in groups))
    )
    sites = read_sites(spark, data_dir).withColumn(
        "site_group", F.explode(matching_groups)
    )
    totals = (
        sum_by_site(read_completed_orders(spark, data_dir), sites, order_totals())
        .groupBy("site_group")
        .agg(
            *alias_columns(
                site_count=F.count("*"),
                order_count=F.sum("order_count"),
                revenue=F.sum("revenue"),
            )
        )
    )
    return zero_fill(totals, "site_group", groups).withColumn(
        "revenue_per_site", F.try_divide("revenue", "site_count")
    )


def downtown_vs_university_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue at downtown and university sites per UTC day."""
    sites = (
        read_sites(spark, data_dir)
        .select(
            "location_id",
            *alias_columns(
                downtown=site_name_contains("Downtown"),
                university=site_name_contains("University"),
            ),
        )
        .filter(F.col("downtown") | F.col("university"))
    )
    return (
        sum_by_site(
            read_completed_orders(spark, data_dir),
            sites,
            order_totals(),
            order_date=utc_date("created_at"),
        )
        .groupBy("order_date")
        .agg(
            *(
                sum_where(F.col(group), "revenue").alias(f"{group}_revenue")
                for group in ("downtown", "university")
            )
        )
        .withColumn(
            "difference", F.col("downtown_revenue") - F.col("university_revenue")
        )
    )


def best_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top site by revenue, including ties, and its lead over the next highest revenue."""
    totals = sum_by_site(
        read_completed_orders(spark, data_dir),
        read_sites(spark, data_dir),
        order_totals(),
    )
    top_revenues = (
        totals.groupBy("revenue")
        .agg(F.sum("order_count").alias("orders"))
        .orderBy(F.desc("revenue"))
        .limit(2)
    )
    revenue_stats = top_revenues.agg(
        F.max("revenue").alias("best"),
        F.when(F.count("orders") == 2, F.max("revenue") - F.min("revenue")).alias(
            "lead_over_next"
        ),
    )
    # Both branches read the same columns and add no filter, so Spark computes ``totals`` once.
    top_sites = totals.join(
        F.broadcast(revenue_stats), F.col("revenue").eqNullSafe(F.col("best"))
    )
    return top_sites.select("location_name", "revenue", "order_count", "lead_over_next")


def takeout_orders_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pickup order count, revenue and share of all orders per site."""
    is_takeout = F.col("fulfillment_method") == "PICKUP"
    measures = {
        "orders": F.count("*"),
        "takeout_orders": F.count_if(is_takeout),
        "takeout_revenue": sum_where(is_takeout),
    }
    totals = sum_by_site(
        read_completed_orders(spark, data_dir), read_sites(spark, data_dir), measures
    )
    return totals.withColumn(
        "takeout_share", F.col("takeout_orders") / F.col("orders")
    ).drop("orders")


def peak_hours_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of day with the highest revenue for each site, including ties."""
    hourly = sum_by_site(
        read_completed_orders(spark, data_dir),
        read_sites(spark, data_dir),
        order_totals(),
        hour_of_day=utc_hour("created_at"),
    )
    ranked = hourly.withColumn(
        "rank",
        F.rank().over(Window.partitionBy("location_name").orderBy(F.desc("revenue"))),
    )
    return ranked.filter(F.col("rank") == 1).select(
        "location_name", "hour_of_day", "revenue", "order_count"
    )


def local_day_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and the busiest hour per site and day, in the time zone of each order's location."""
    hourly = (
        read_orders_with_local_time(spark, data_dir)
        .groupBy(
            "location_name",
            *alias_columns(
                local_date=utc_date("local_time"), hour=utc_hour("local_time")
            ),
        )
        .agg(*alias_columns(**order_totals(), fallback_orders=F.count_if("fallback")))
    )
    return hourly.groupBy("location_name", "local_date").agg(
        *(
            F.sum(name).alias(name)
            for name in ("order_count", "revenue", "fallback_orders")
        ),
        F.max_by("hour", F.col("order_count") * 24 - F.col("hour")).alias(
            "busiest_hour"
        ),
    )


def franchise_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and trading days by site, with state and account subtotals and a grand total."""
    levels = ["account_id", "location_state", "location_name"]
    locations = read_sites(
        spark, data_dir, "account_id", F.col("state").alias("location_state")
    )
    daily = sum_by_site(
        read_completed_orders(spark, data_dir),
        locations,
        order_totals(),
        day=utc_date("created_at"),
    )
    totals = daily.rollup(*levels).agg(
        *alias_columns(
            rollup_level=F.lit(["site", "state", "account", "total"])[
                F.bit_count(F.grouping_id())
            ],
            order_count=F.sum("order_count"),
            revenue=F.sum("revenue"),
            trading_days=F.count_distinct("day"),
        )
    )
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", "franchise_name"
    )
    return totals.join(accounts, "account_id", "left").select(
        "rollup_level",
        *(null_to_empty(level).alias(level) for level in levels),
        "franchise_name",
        "order_count",
        "revenue",
        "trading_days",
    )
