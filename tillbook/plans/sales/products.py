"""Product sales reports on completed order lines. An empty item name means the item is not in the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.model import SOURCES
from tillbook.operators.ranking import rank_descending, top_per_group
from tillbook.plans.facts import (
    line_totals,
    site_name_contains,
    read_sites,
    read_sold_lines,
    read_sold_lines_for_locations,
    sum_where,
)

# Beverage categories are matched by keyword because each channel names them differently.
BEVERAGE_KEYWORDS = ("drink", "beverage", "coffee", "beer", "wine", "cocktail")
DELIVERY_PLATFORM = "doordash"


def _item_totals(lines: DataFrame, *group_keys: str) -> DataFrame:
    return (
        lines.filter(F.col("item_name") != "")
        .groupBy(*group_keys, "item_name")
        .agg(*alias_columns(**line_totals()))
    )


def _best_seller_ordering() -> list[Column]:
    return [F.desc("units"), F.asc("item_name")]


def top_selling_items(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` items by units sold across all channels, breaking ties by name."""
    top_items = (
        _item_totals(read_sold_lines(spark, data_dir))
        .orderBy(*_best_seller_ordering())
        .limit(top_n)
    )
    ranking = top_items.agg(
        F.sort_array(
            F.collect_list(F.struct(-F.col("units"), *top_items.columns))
        ).alias("items")
    )
    return ranking.select(F.posexplode("items").alias("position", "item")).select(
        (F.col("position") + 1).alias("item_rank"),
        "item.item_name",
        "item.units",
        "item.revenue",
    )


def top_items_at_malls(
    spark: SparkSession, data_dir: str, site_keyword: str = "Mall", top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` best-selling items at each site whose name contains ``site_keyword``."""
    lines = read_sold_lines_for_locations(
        spark,
        data_dir,
        read_sites(spark, data_dir).filter(site_name_contains(site_keyword)),
    )
    top_items = top_per_group(
        _item_totals(lines, "location_name"),
        ["location_name"],
        _best_seller_ordering(),
        top_n,
        "item_rank",
    )
    return top_items.select(
        "location_name", "item_rank", "item_name", "units", "revenue"
    )


def beverage_sales_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return beverage units, revenue and share of order line revenue per site."""
    is_beverage = F.lower("category").rlike("|".join(BEVERAGE_KEYWORDS))
    beverage_revenue = sum_where(F.col("beverage"), "total_price")
    return (
        read_sold_lines_for_locations(spark, data_dir, read_sites(spark, data_dir))
        .withColumn("beverage", is_beverage)
        .groupBy("location_name")
        .agg(
            *alias_columns(
                beverage_units=sum_where(F.col("beverage"), "quantity"),
                beverage_revenue=beverage_revenue,
                beverage_share=F.try_divide(beverage_revenue, F.sum("total_price")),
            )
        )
    )


def category_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units and revenue per category, ranked by revenue."""
    totals = (
        read_sold_lines(spark, data_dir)
        .groupBy("category")
        .agg(*alias_columns(**line_totals()))
    )
    return rank_descending(totals, "revenue", "revenue_rank").select(
        *totals.columns, "revenue_rank"
    )


def cross_channel_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average delivery platform and in-house prices for each item sold through both."""
    is_platform = F.col("source_name") == DELIVERY_PLATFORM
    is_paid_catalog_item = (
        (F.col("item_name") != "")
        & (F.col("quantity") > 0)
        & (F.col("total_price") > 0)
    )
    segments = {"platform": is_platform, "house": ~is_platform}
    return (
        read_sold_lines(spark, data_dir)
        .filter(is_paid_catalog_item & F.col("source_name").isin(*SOURCES))
        .groupBy("item_name")
        .agg(
            *(
                sum_where(condition, "quantity").alias(f"{segment}_units")
                for segment, condition in segments.items()
            ),
            *(
                F.try_divide(
                    sum_where(condition, "total_price"),
                    sum_where(condition, "quantity"),
                ).alias(f"{segment}_price")
                for segment, condition in segments.items()
            ),
        )
        .dropna()
        .withColumn("price_ratio", F.col("platform_price") / F.col("house_price"))
    )
