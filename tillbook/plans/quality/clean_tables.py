"""Data quality checks for the clean location, order and order line tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    UUID_PATTERN,
    first_matching_label,
    alias_columns,
    null_to_zero,
)
from tillbook.functions.json_values import AMOUNT, integer
from tillbook.model import SOURCES, STATUSES, TABLE_SCHEMAS
from tillbook.operators.rows import (
    with_columns_evaluated_once,
    union_all,
    with_json_fields,
)
from tillbook.sources.warehouse import read_table

# Maps each clean table to its (parent table, foreign key column, amount column).
FOREIGN_KEYS = {
    "pos_locations": ("accounts", "account_id", None),
    "pos_orders": ("pos_locations", "location_id", "total_amount"),
    "pos_order_items": ("pos_orders", "order_id", "total_price"),
}
OPTIONAL_COLUMNS = ("metadata",)
UUID_COLUMNS = ("account_id", "location_id", "order_id", "order_item_id")
ALLOWED_VALUES = {"source_name": SOURCES, "status": STATUSES}
GEO_FIELDS = ("city", "state", "country")


def _violation_type(column_name: str, dtype: str) -> Column:
    value = F.col(column_name)
    checks = {"missing": value.isNull()}
    if dtype == "string":
        checks["blank"] = F.trim(value) == ""
    if column_name in UUID_COLUMNS:
        checks["bad_uuid"] = ~value.rlike(UUID_PATTERN)
    if column_name in ALLOWED_VALUES:
        checks["unknown_value"] = ~value.isin(*ALLOWED_VALUES[column_name])
    return first_matching_label(checks)


def find_schema_violations(df: DataFrame, table: str) -> DataFrame:
    """Return one row per value that violates the declared schema of ``table``."""
    violations = {
        name: _violation_type(name, dtype)
        for name, dtype in TABLE_SCHEMAS[table].items()
        if name not in OPTIONAL_COLUMNS
    }
    return (
        df.select(
            *alias_columns(
                table_name=F.lit(table), row_id=F.col(df.columns[0]), **violations
            )
        )
        .dropna("all", subset=list(violations))
        .unpivot(["table_name", "row_id"], list(violations), "column_name", "problem")
        .filter(F.col("problem").isNotNull())
    )


def silver_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every missing, blank, malformed or unknown value in the three clean tables."""
    return union_all(
        find_schema_violations(read_table(spark, data_dir, table), table)
        for table in FOREIGN_KEYS
    )


def referential_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that reference a missing account, location or order, with the amount affected."""

    def find_orphans(
        table: str, parent_table: str, foreign_key: str, amount_column: str | None
    ) -> DataFrame:
        df = read_table(spark, data_dir, table)
        return df.join(
            read_table(spark, data_dir, parent_table), foreign_key, "left_anti"
        ).select(
            *alias_columns(
                table_name=F.lit(table),
                row_id=F.col(df.columns[0]),
                missing_id=F.col(foreign_key),
                amount=(
                    F.col(amount_column)
                    if amount_column
                    else F.lit(None).cast("bigint")
                ),
            )
        )

    return union_all(
        find_orphans(table, *relationship)
        for table, relationship in FOREIGN_KEYS.items()
    )


def location_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that city, state and country are consistent across each site's locations, and list fields that differ."""
    variant_count = F.count_distinct(F.struct(*GEO_FIELDS))
    return (
        read_table(spark, data_dir, "pos_locations")
        .groupBy(F.col("name").alias("location_name"))
        .agg(
            *alias_columns(
                location_count=F.count("*"),
                source_count=F.count_distinct("source_name"),
                variant_count=variant_count,
                agrees=variant_count == 1,
                differing_fields=F.concat_ws(
                    ",",
                    *(F.when(F.min(name) != F.max(name), name) for name in GEO_FIELDS),
                ),
            )
        )
    )


def item_price_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose total doesn't equal quantity times unit price.

    Where the unit price may have been derived from the total, a positive difference below the quantity is
    classified as 'rounding'. DoorDash provides explicit unit prices, so any difference there is a 'mismatch'.
    """
    difference = F.col("total_price") - F.col("quantity") * F.col("unit_price")
    is_rounding_error = (
        (F.col("source_name") != "doordash")
        & (difference > 0)
        & (difference < F.col("quantity"))
    )
    return (
        read_table(spark, data_dir, "pos_order_items")
        .filter(difference != 0)
        .select(
            "order_item_id",
            "order_id",
            "source_name",
            *alias_columns(
                difference=difference,
                kind=F.when(is_rounding_error, "rounding").otherwise("mismatch"),
            ),
        )
    )


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines don't sum to the subtotal, or whose components don't sum to the total."""
    orders = with_json_fields(
        read_table(spark, data_dir, "pos_orders"), "metadata", {"delivery_fee": AMOUNT}
    )
    delivery_fee = null_to_zero(integer(F.col("fields.delivery_fee")))
    expected_total = (
        F.col("subtotal") + F.col("tax_amount") + F.col("tip_amount") + delivery_fee
    )
    orders_with_gap = with_columns_evaluated_once(
        orders, total_gap=F.col("total_amount") - expected_total
    )
    line_totals = (
        read_table(spark, data_dir, "pos_order_items")
        .groupBy("order_id")
        .agg(*alias_columns(lines=F.count("*"), price=F.sum("total_price")))
    )
    return (
        orders_with_gap.join(line_totals, "order_id", "left")
        .select(
            "order_id",
            "source_name",
            *alias_columns(
                line_count=null_to_zero("lines"),
                line_gap=F.col("subtotal") - null_to_zero("price"),
            ),
            "total_gap",
        )
        .filter((F.col("line_gap") != 0) | (F.col("total_gap") != 0))
    )
