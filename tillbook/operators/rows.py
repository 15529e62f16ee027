"""Row-level helpers for evaluating expressions once, parsing JSON columns and building small literal DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import make_struct
from tillbook.functions.json_values import Shape, parse_json_object

_MIN_SCAN_TASK_BYTES = 4 << 20
_LARGEST_BROADCAST_TABLE_BYTES = 48 << 20


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse a
    document once for every predicate on it. Generator output is never inlined.
    """
    return rows.select("*", F.inline(F.array(make_struct(**columns))))


def _allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key. By default, the variant parser rejects the document as malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def with_parsed_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``with_columns_evaluated_once``, but allow duplicate keys in columns that parse JSON."""
    _allow_duplicate_json_keys(rows.sparkSession)
    return with_columns_evaluated_once(rows, **columns)


def parse_valid_documents(
    rows: DataFrame, json_col: str, schema: dict[str, Shape]
) -> DataFrame:
    """The rows whose text column is one complete JSON object, with that object as the struct ``document``."""
    return with_parsed_columns(
        rows, document=parse_json_object(json_col, schema)
    ).filter(F.col("document").isNotNull())


def with_json_fields(
    rows: DataFrame, json_col: str, schema: dict[str, Shape]
) -> DataFrame:
    """Parse ``json_col`` into a ``fields`` struct. Queries that don't use the struct skip parsing."""
    _allow_duplicate_json_keys(rows.sparkSession)
    return rows.withColumn("fields", parse_json_object(json_col, schema))


def _estimate_size_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(subset_df: DataFrame, table_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``subset_df`` if its stored source table, ``table_df``, is at most 48 MB.

    Intended for dimensions joined to much larger fact tables, where broadcasting helps well above the session's threshold.
    """
    return (
        F.broadcast(subset_df)
        if _estimate_size_bytes(table_df) <= _LARGEST_BROADCAST_TABLE_BYTES
        else subset_df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition stored data across all cores if its scan is too small to use them. Call before a step that expands rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if _estimate_size_bytes(df) >= parallelism * _MIN_SCAN_TASK_BYTES
        else df.repartition(parallelism)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def values_to_df(spark: SparkSession, column: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame in the JVM with one row per value."""
    return spark.range(0, 1, 1, 1).select(F.explode(F.lit(list(values))).alias(column))


def empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    null_exprs = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {null_exprs} LIMIT 0")
