"""Bulk execution of SQL statements in the sandbox, with results cached per distinct statement and data version."""

import uuid
from collections import deque
from collections.abc import Callable
from contextlib import suppress
from functools import cache, partial

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.merging import join_aggregate
from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import union_all
from tillbook.plans.assistant.dialect import UnsupportedSqlError
from tillbook.plans.assistant.gate import (
    STATEMENT_ERRORS,
    STORED_RELATIONS,
    Refused,
    SqlSandbox,
    format_error,
)
from tillbook.plans.assistant.prepared import run_template, parameterize_statements
from tillbook.session import iter_concurrent_results
from tillbook.sources.folders import Folder, create_run_folder, stage
from tillbook.sources.warehouse import get_data_version

CONCURRENT_STATEMENTS = 8
_MIN_BATCH_SIZE = 3
# The SQLSTATE classes for an unsupported feature, a cardinality violation, a data exception and a syntax error.
_NON_RETRYABLE_SQLSTATE_CLASSES = ("0A", "21", "22", "42")
_RESULT_SCHEMA = "position bigint, row string, error string, statement_id string"
_RESULT_EXPRS = (
    "monotonically_increasing_id() AS position",
    "to_json(struct(*), map('ignoreNullFields', 'false')) AS row",
)


def statement_id(statement: Column | str) -> Column:
    """Return the cache key for a statement's results."""
    return F.sha2(statement, 256)


def _is_non_retryable(error: Exception) -> bool:
    """Return whether the error was caused by the statement or the data, rather than by executors or storage."""
    if isinstance(error, PySparkException):
        return (error.getSqlState() or "").startswith(_NON_RETRYABLE_SQLSTATE_CLASSES)
    return isinstance(error, (Refused, UnsupportedSqlError))


def _run(
    gate: SqlSandbox, text: str, name: str, kept_dir: str, passing_dir: str
) -> None:
    """Run a statement and write its rows or its error. Spark commits writes atomically, so a failure leaves no rows."""
    try:
        gate.query(text).selectExpr(*_RESULT_EXPRS).write.mode("append").parquet(
            f"{kept_dir}/{name}"
        )
    except STATEMENT_ERRORS as error:
        error_dir = kept_dir if _is_non_retryable(error) else passing_dir
        gate.session.sql("SELECT ? AS error", [format_error(error)]).write.mode(
            "append"
        ).parquet(f"{error_dir}/{name}")


def _read_results(spark: SparkSession, *folders: str) -> DataFrame:
    return spark.read.schema(_RESULT_SCHEMA).parquet(*folders)


def _has_success_marker(spark: SparkSession, folder: Folder, name: str) -> bool:
    return Folder(spark, f"{folder.path}/{name}/_SUCCESS").exists()


def _read_batched_results(spark: SparkSession, folder: Folder) -> DataFrame:
    return _read_results(
        spark,
        *(
            f"{folder.path}/{name}"
            for name in folder.names()
            if _has_success_marker(spark, folder, name)
        ),
    )


def _file_form(gate: SqlSandbox, form: Row, statements_dir: str, kept_dir: str) -> None:
    """Write the results of a template's statements plus one marker row each, or nothing if any statement fails."""
    with suppress(*STATEMENT_ERRORS):
        statements = gate.session.read.parquet(
            f"{statements_dir}/form_id={form.form_id}"
        )
        results = run_template(
            gate, form.form, form.example, form.most_rows, statements
        )
        union_all([results, statements.select("statement_id")]).write.parquet(
            f"{kept_dir}/{uuid.uuid4().hex}"
        )


def _run_batched_by_template(
    statements: DataFrame, gate: Callable[[], SqlSandbox], kept_dir: str
) -> None:
    """Run statements that differ only in their parameters as a batch where possible, and cache the results."""
    spark = statements.sparkSession
    statements = stage(
        parameterize_statements(statements)
        .dropna(subset=["form"])
        .withColumn("form_id", statement_id("form"))
    )
    agg_exprs = (
        F.min("statement").alias("example"),
        F.max("row_limit").alias("most_rows"),
        F.count("*").alias("size"),
    )
    templates = stage(
        statements.groupBy("form_id", "form")
        .agg(*agg_exprs)
        .filter(F.col("size") >= _MIN_BATCH_SIZE)
    )
    batchable = join_aggregate(
        statements.drop("statement", "form"),
        templates.select("form_id"),
        ["form_id"],
        "semi",
    )
    statements_dir = f"{create_run_folder(spark)}/statements"
    batchable.hint("rebalance", "form_id").write.partitionBy("form_id").parquet(
        statements_dir
    )
    tasks = (
        partial(_file_form, gate(), template, statements_dir, kept_dir)
        for template in templates.toLocalIterator()
    )
    deque(iter_concurrent_results(spark, tasks, CONCURRENT_STATEMENTS), maxlen=0)


def run_statements(statements: DataFrame, data_dir: str, work_dir: str) -> DataFrame:
    """Run each distinct query in the ``statement`` column against the tables in ``data_dir`` and return its full result.

    Each result row is returned as JSON in ``row``, with its ``statement_id`` and a ``row_no`` that preserves the query's
    ordering. A rejected or failed statement returns a single ``error`` row instead and doesn't affect the others.
    Results are cached in ``work_dir`` until one of the tables changes. Only potentially transient cluster failures
    are not cached, so those statements are retried on the next call.

    Statements that differ only in their parameters are batched into one query, falling back to individual execution
    if batching is unsupported or fails.
    """
    spark = statements.sparkSession
    cache_folder = Folder(
        spark,
        f"{work_dir}/{get_data_version(spark, data_dir, *STORED_RELATIONS.values())}",
    )
    cache_folder.create()
    result_dirs = cache_folder.path, create_run_folder(spark)
    distinct_statements = stage(
        statements.select(
            statement_id("statement").alias("statement_id"), "statement"
        ).distinct()
    )
    get_sandbox = cache(partial(SqlSandbox, spark, data_dir, for_many=True))
    batch_folder = Folder(spark, f"{cache_folder.path}-by-form")
    cached = union_all(
        [
            _read_results(spark, cache_folder.path),
            _read_batched_results(spark, batch_folder).filter(F.isnull("row")),
        ]
    )
    _run_batched_by_template(
        distinct_statements.join(
            cached.select("statement_id").distinct(), "statement_id", "anti"
        ),
        get_sandbox,
        batch_folder.path,
    )
    batched_results = _read_batched_results(spark, batch_folder)
    unbatched = stage(
        distinct_statements.join(
            batched_results.filter(F.isnull("row")), "statement_id", "anti"
        )
    )
    statement_partitions = (
        (row.statement, f"statement_id={row.statement_id}")
        for row in unbatched.toLocalIterator()
    )
    pending = (
        (sql, partition)
        for sql, partition in statement_partitions
        if not _has_success_marker(spark, cache_folder, partition)
    )
    tasks = (
        partial(_run, get_sandbox(), sql, partition, *result_dirs)
        for sql, partition in pending
    )
    deque(iter_concurrent_results(spark, tasks, CONCURRENT_STATEMENTS), maxlen=0)
    all_results = union_all(
        [
            *(_read_results(spark, folder) for folder in result_dirs),
            batched_results.filter(F.isnotnull("row")),
        ]
    )
    requested_results = stage(
        all_results.join(distinct_statements, "statement_id", "semi")
    )
    return with_row_number(
        requested_results, ["position"], "row_no", within="statement_id"
    ).drop("position")
