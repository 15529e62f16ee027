"""Add zero-filled rows and totals to aggregated DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_zero
from tillbook.operators.rows import values_to_df, union_all
from tillbook.sources.folders import checkpoint

TOTAL = "total"


def _add_zero_rows(agg_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    measures = [name for name in agg_df.columns if name not in keys_df.columns]
    return (
        union_all([agg_df, keys_df])
        .groupBy(*keys_df.columns)
        .agg(*(null_to_zero(F.sum(m)).alias(m) for m in measures))
    )


def zero_fill(agg_df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Add a zero-filled row for each of ``values`` missing from ``key``. All other columns must be additive."""
    return _add_zero_rows(agg_df, values_to_df(agg_df.sparkSession, key, values))


def zero_fill_with_total(
    agg_df: DataFrame, key: str, values: Sequence[str]
) -> DataFrame:
    """Apply ``zero_fill`` and add a 'total' row that sums all other rows."""
    exploded_df = agg_df.withColumn(key, F.explode(F.array(key, F.lit(TOTAL))))
    return zero_fill(exploded_df, key, [*values, TOTAL])


def fill_missing_days(
    daily_df: DataFrame, date_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add zero-filled rows for missing dates between each group's first and last date."""
    daily_df = checkpoint(daily_df)
    bounds_df = daily_df.groupBy(*group_cols).agg(
        F.unix_date(F.min(date_col)).alias("first"),
        F.unix_date(F.max(date_col)).alias("last"),
    )
    epoch_days_df = bounds_df.select(
        *group_cols, F.explode(F.sequence("first", "last")).alias(date_col)
    )
    return _add_zero_rows(
        daily_df, epoch_days_df.withColumn(date_col, F.date_from_unix_date(date_col))
    )
