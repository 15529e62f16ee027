"""Row numbering and ranking without sorting an entire group or table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_zero
from tillbook.operators.merging import join_aggregate
from tillbook.sources.folders import checkpoint

SortOrder = Sequence[Column | str]


def _with_prefix_sum(
    df: DataFrame, group: Column, order_by: SortOrder, weight: Column
) -> DataFrame:
    """Add ``_before``, the exclusive prefix sum of ``weight`` within each group.

    Rows are range-partitioned evenly, so a large group spans many partitions. Each partition is
    summed independently, then offset by the group's total in earlier partitions. Only a partition's
    first group can have started earlier, so there is at most one offset per partition to broadcast.
    The checkpoint fixes the sampled partition boundaries for both consumers, even if executors are lost.
    """
    partitioned_df = checkpoint(
        df.withColumns({"_group": F.struct(group), "_weight": weight})
        .repartitionByRange("_group", *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    preceding_rows = (
        Window.partitionBy("_group", "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums_df = partitioned_df.withColumn(
        "_before", null_to_zero(F.sum("_weight").over(preceding_rows))
    )
    preceding_partitions = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy("_group", "_slice")
        .agg(F.sum(F.sum("_weight")).over(preceding_partitions).alias("_shift"))
        .filter(F.col("_shift").isNotNull())
    )
    joined_df = local_sums_df.join(
        F.broadcast(offsets_df), ["_group", "_slice"], "left"
    )
    return joined_df.select(
        *df.columns, (null_to_zero("_shift") + F.col("_before")).alias("_before")
    )


def with_exclusive_cumsum(
    df: DataFrame,
    order_by: SortOrder,
    value_col: str,
    output_col: str,
    within: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``value_col``, excluding the current row and optionally grouped by ``within``.

    ``order_by`` must break all ties.
    """
    cumsum_df = _with_prefix_sum(
        df, F.col(within) if within else F.lit(0), order_by, F.col(value_col)
    )
    return cumsum_df.withColumnRenamed("_before", output_col)


def with_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str, within: str | None = None
) -> DataFrame:
    """Add consecutive row numbers starting at 1, optionally grouped by ``within``.

    ``order_by`` must break all ties.
    """
    numbered_df = _with_prefix_sum(
        df, F.col(within) if within else F.lit(0), order_by, F.lit(1)
    )
    return numbered_df.select(*df.columns, (F.col("_before") + 1).alias(output_col))


def rank_descending(df: DataFrame, measure: str, output_col: str) -> DataFrame:
    """Rank rows by descending ``measure``. Ties share a rank and leave gaps, as in SQL RANK; nulls get a null rank."""
    df = checkpoint(df)
    counts_df = df.filter(F.col(measure).isNotNull()).groupBy(measure).count()
    ranks_df = _with_prefix_sum(counts_df, F.lit(0), [F.desc(measure)], F.col("count"))
    return join_aggregate(
        df,
        ranks_df.select(measure, (F.col("_before") + 1).cast("int").alias(output_col)),
        [measure],
        "left",
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)
