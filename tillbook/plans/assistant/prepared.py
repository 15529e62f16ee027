"""Batch statements that differ only in their parameters into one lateral join against a parameter table.

A parameter is a string literal in a comparison, or the row count of a trailing LIMIT. Replacing the parameters with
placeholders gives the statement's template (the ``form`` column). Spark decorrelates the lateral join into ordinary
joins and aggregates, so tables are scanned once per template instead of once per statement.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.rows import with_columns_evaluated_once
from tillbook.plans.assistant.dialect import (
    COMMENT_PATTERN,
    LITERAL_PATTERN,
    QUOTED_IDENTIFIER_PATTERN,
    Statement,
    UnsupportedSqlError,
)
from tillbook.plans.assistant.gate import SqlSandbox

_PARAMETER_PREFIX = "_argument_"
_COMPARISON_LITERAL_PATTERN = rf"[=<>]\s*{LITERAL_PATTERN}(?=(?>\s|{COMMENT_PATTERN})*+(?:\z|[);]|(?i:AND|OR|GROUP|ORDER)\b))"
_TOKEN_PATTERN = rf"{_COMPARISON_LITERAL_PATTERN}|{LITERAL_PATTERN}|{QUOTED_IDENTIFIER_PATTERN}|{COMMENT_PATTERN}|->>?|[\w\s]+|[\s\S]"
_LIMIT_PATTERN = r"(?i)\sLIMIT\s+(\d{1,9})[\s;]*\z"
_SORT_ITEM_PATTERN = r"(\w+)(?:\s+(ASC|DESC))?"
_TOP_N_PATTERN = rf"(?i)\sORDER\s+BY\s+({_SORT_ITEM_PATTERN}(?:\s*,\s*{_SORT_ITEM_PATTERN})*)\s+LIMIT {_PARAMETER_PREFIX}\Z"
# Clauses that have no effect in a correlated subquery, or whose semantics may change there.
_UNBATCHABLE_PATTERN = (
    r"(?i)\b(?:ORDER|SORT|CLUSTER|LIMIT|OFFSET|FETCH|OVER|HAVING|UNION|INTERSECT|EXCEPT|MINUS|ROLLUP|CUBE|GROUPING"
    r"|LEFT|RIGHT|FULL|ANTI|LATERAL|RECURSIVE|TABLESAMPLE|rand\w*|uniform|uuid|shuffle)\b"
)


def parameterize_statements(statements: DataFrame) -> DataFrame:
    """Add each ``statement``'s template (``form``), its placeholder values (``arguments``) and its ``row_limit``."""

    def is_parameter(token: Column) -> Column:
        return token.rlike(r"^[=<>]\s*'")

    def to_template_token(token: Column, index: Column) -> Column:
        placeholder = F.format_string(
            f"%s {_PARAMETER_PREFIX}%d ", F.left(token, F.lit(1)), index
        )
        return (
            F.when(is_parameter(token), placeholder)
            .when(token.rlike(r"^(?:--|/\*)"), " ")
            .otherwise(token)
        )

    def extract_parameter_value(token: Column) -> Column:
        return F.when(
            is_parameter(token),
            F.regexp_replace(F.regexp_extract(token, "(?s)'(.*)'", 1), "''", "'"),
        )

    df = with_columns_evaluated_once(
        statements, pieces=F.regexp_extract_all("statement", F.lit(_TOKEN_PATTERN), 0)
    )
    df = with_columns_evaluated_once(
        df, form=F.concat_ws("", F.transform("pieces", to_template_token))
    )
    template = F.when(
        ~F.lower("statement").contains(_PARAMETER_PREFIX),
        F.regexp_replace("form", _LIMIT_PATTERN, f" LIMIT {_PARAMETER_PREFIX}"),
    )
    return df.select(
        *statements.columns,
        template.alias("form"),
        F.transform("pieces", extract_parameter_value).alias("arguments"),
        F.regexp_extract("form", _LIMIT_PATTERN, 1).try_cast("int").alias("row_limit"),
    )


def _sort_key(sort_item: str, direction: str, columns: list[str]) -> Column:
    matching_indices = [
        index
        for index, name in enumerate(columns)
        if sort_item == (str(index + 1) if sort_item.isdigit() else name)
    ]
    if len(matching_indices) != 1:
        raise UnsupportedSqlError(f"{sort_item} is not one column of the result.")
    column = F.col(f"value_{matching_indices[0]}")
    return (
        column.desc_nulls_first()
        if direction.upper() == "DESC"
        else column.asc_nulls_last()
    )


def run_template(
    sandbox: SqlSandbox,
    template: str,
    example_sql: str,
    max_row_limit: int | None,
    statements: DataFrame,
) -> DataFrame:
    """Run ``statements`` that share a template and return each JSON ``row`` with its ``statement_id`` and ``position``.

    ``example_sql`` is the text of one of the statements, and ``max_row_limit`` is their largest LIMIT. Raises one of
    the sandbox's ``STATEMENT_ERRORS`` if they must be run individually.
    """
    top_n_match = re.search(_TOP_N_PATTERN, template)
    body = template[: top_n_match.start()] if top_n_match else template
    if re.search(_UNBATCHABLE_PATTERN, Statement(body).code):
        raise UnsupportedSqlError("This form cannot be a correlated subquery.")
    example_df = sandbox.query(example_sql)
    param_columns = (
        F.col("arguments")[int(index)].alias(f"{_PARAMETER_PREFIX}{index}")
        for index in re.findall(rf"{_PARAMETER_PREFIX}(\d+)", body)
    )
    params_df = statements.select(
        F.struct("statement_id", "row_limit").alias(_PARAMETER_PREFIX), *param_columns
    )
    df = sandbox.query_for_each(body, params_df, _PARAMETER_PREFIX)
    if df.dtypes[1:] != example_df.dtypes:
        raise UnsupportedSqlError("The result's columns depend on the arguments.")

    value_columns = [f"value_{index}" for index in range(len(example_df.columns))]
    df = df.toDF("asked", *value_columns).select("asked.*", *value_columns)
    if top_n_match:
        sort_keys = [
            _sort_key(*sort_item, example_df.columns)
            for sort_item in re.findall(
                _SORT_ITEM_PATTERN, top_n_match[1], re.IGNORECASE
            )
        ]
        df = df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy("statement_id").orderBy(*sort_keys)),
        )
        # A constant bound lets Spark apply the limit within each task, before the shuffle.
        df = df.filter(
            (F.col("position") <= max_row_limit)
            & (F.col("position") <= F.col("row_limit"))
        )
    else:
        df = df.withColumn("position", F.monotonically_increasing_id())
    row_struct = F.struct(
        *(
            F.col(column).alias(name)
            for column, name in zip(value_columns, example_df.columns)
        )
    )
    row_json = F.to_json(row_struct, {"ignoreNullFields": "false"}).alias("row")
    return df.select("statement_id", F.col("position").cast("long"), row_json)
