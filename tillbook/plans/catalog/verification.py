"""Validate the curated catalog against the items sold on each channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import first_matching_label, alias_columns, present
from tillbook.functions.menu_text import clean_category
from tillbook.functions.clock import utc_date
from tillbook.model import ITEM_KEY, SOURCES, UNKNOWN_CATEGORY
from tillbook.operators.filling import zero_fill_with_total
from tillbook.plans.catalog import menu
from tillbook.plans.facts import read_sold_lines, sum_where
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse, read_table

FINDINGS = ("missing_in_catalog", "not_in_orders", "not_in_source", "category_mismatch")


def check_catalog(
    item_catalog: DataFrame, feed_files: DataFrame, menu_export: DataFrame
) -> DataFrame:
    """Return one row per ``curated`` or sold item id with its ``finding``, which is null if all checks pass."""
    entries = (
        menu.get_curated_entries(item_catalog)
        .filter(F.col("source_name").isin(*SOURCES))
        .select(
            *ITEM_KEY,
            F.col("category").alias("catalog_category"),
            F.lit(True).alias("curated"),
        )
    )
    has_source_details = F.col("raw_category").isNotNull()
    items = (
        entries.join(
            menu.get_source_item_details(feed_files, menu_export), ITEM_KEY, "full"
        )
        .fillna(False, ["curated", "sold"])
        .filter(F.col("curated") | F.col("sold"))
        .withColumn(
            "source_category",
            F.when(has_source_details, clean_category("raw_category")),
        )
    )
    finding = first_matching_label(
        {
            "missing_in_catalog": ~F.col("curated"),
            "not_in_orders": ~F.col("sold")
            & (F.col("source_name") == menu.MENU_SOURCE),
            "not_in_source": ~has_source_details,
            "category_mismatch": present("catalog_category")
            != F.col("source_category"),
        }
    )
    return items.select(
        *ITEM_KEY,
        finding.alias("finding"),
        "source_category",
        "catalog_category",
        "curated",
    )


def summarize_findings(check_results: DataFrame) -> DataFrame:
    """Return the curated item count, the count of each finding and a verdict, per source and in total."""
    counts = check_results.groupBy("source_name").agg(
        F.count_if("curated").alias("catalog_items"),
        *(F.count_if(F.col("finding") == f).alias(f) for f in FINDINGS),
    )
    verdict = first_matching_label(
        {
            "issues": F.col("missing_in_catalog")
            + F.col("not_in_orders")
            + F.col("not_in_source")
            > 0,
            "category_errors": F.col("category_mismatch") > 0,
        }
    )
    return zero_fill_with_total(counts, "source_name", SOURCES).withColumn(
        "verdict", verdict.otherwise("ok")
    )


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("item_catalog", "feed_files", "square_catalog")
    )
    return check_catalog(*tables)


def verify_item_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return stale ids, missing ids and category mismatches, and write totals and verdicts to ``catalog_verification``."""
    check_results = checkpoint(_checked(spark, data_dir))
    Warehouse(spark, output_dir).replace(
        "catalog_verification", summarize_findings(check_results)
    )
    return check_results.filter(F.col("finding").isNotNull()).drop("curated")


def catalog_verification_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog check's totals and verdict, per source and overall."""
    return summarize_findings(_checked(spark, data_dir)).select(
        "source_name",
        "catalog_items",
        *alias_columns(
            id_errors=F.col("not_in_orders") + F.col("not_in_source"),
            category_errors=F.col("category_mismatch"),
            missing_items=F.col("missing_in_catalog"),
        ),
        "verdict",
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items and revenue that product reports omit due to missing catalog entries, by source and UTC month."""
    is_unnamed = F.col("item_name") == ""
    return (
        read_sold_lines(spark, data_dir, "created_at")
        .groupBy(
            "source_name", F.trunc(utc_date("created_at"), "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_unnamed).alias("unnamed_lines"),
            F.count_if(F.col("category").isin("", UNKNOWN_CATEGORY)).alias(
                "uncategorized_lines"
            ),
            F.sum("total_price").alias("revenue"),
            sum_where(is_unnamed, "total_price").alias("unnamed_revenue"),
        )
        .withColumn("unnamed_share", F.try_divide("unnamed_revenue", "revenue"))
    )
