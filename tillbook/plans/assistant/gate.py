"""Run untrusted SQL in a sandbox that only allows reads from the five analytics relations."""

import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.assistant.dialect import Statement, UnsupportedSqlError
from tillbook.plans.gold.views import build_views, register_temp_views
from tillbook.session import run_concurrently, clone_session
from tillbook.sources.folders import checkpoint, stage
from tillbook.sources.warehouse import read_table

STORED_RELATIONS = {
    "locations": "pos_locations",
    "orders": "pos_orders",
    "order_items": "pos_order_items",
}
RELATIONS = (*STORED_RELATIONS, "ai_orders", "ai_order_items")

# Keywords that start a statement that modifies data, schemas or privileges.
WRITE_KEYWORDS = (
    "DELETE",
    "DROP",
    "INSERT",
    "UPDATE",
    "ALTER",
    "CREATE",
    "TRUNCATE",
    "GRANT",
    "REVOKE",
)

# Spark SQL features that let a query call Java methods, run external programs or build identifiers dynamically.
_SANDBOX_ESCAPE_PATTERN = re.compile(
    r"\b(?:(?:try_)?reflect|java_method|identifier)\b|\bUSING\s*r?'", re.IGNORECASE
)
_SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    "spark.sql.parser.escapedStringLiterals": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.ui.explainMode": "simple",
}
_SOURCELESS_PLAN_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "ResolvedInlineTable",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}
_INTEGER_TYPES = ("byte", "short", "integer", "long")
_INTEGER_CAST_PREFIX = "bigint(/* as in PostgreSQL */"
_CAST_ARGUMENT_PATTERN = re.compile(r"cast\(outer\((\w+)#\d+\) as (\w+)\)")
_DISALLOWED_RELATION_MESSAGE = (
    f"Only these relations may be read: {', '.join(RELATIONS)}."
)

CATEGORY_ATTACH_RATES_SQL = """
WITH city_totals AS (
    SELECT location_city, COUNT(*) AS city_orders FROM ai_orders WHERE status = 'completed' GROUP BY location_city
), category_totals AS (
    SELECT location_city, category, COUNT(DISTINCT order_id) AS orders_with_category, SUM(total_price) AS revenue
    FROM ai_order_items WHERE order_status = 'completed' GROUP BY location_city, category
)
SELECT location_city, category, orders_with_category, revenue, city_orders,
       orders_with_category::float / city_orders AS attach_rate
FROM category_totals JOIN city_totals USING (location_city)
"""


class Refused(ValueError):
    """Raised when the sandbox rejects a statement."""


STATEMENT_ERRORS = (Refused, UnsupportedSqlError, PySparkException, Py4JJavaError)


class StatementResult(NamedTuple):
    """A statement's result rows, or an error message if it was rejected or failed."""

    rows: DataFrame | None
    error: str | None


def format_error(error: Exception) -> str:
    """Format an error as a one-line, user-facing message starting with 'Refused' or 'Failed'."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return f"{'Refused' if isinstance(error, Refused) else 'Failed'}: {message.strip().splitlines()[0]}"


def _validate_keywords(statement: Statement) -> None:
    """Reject unsafe statements by keyword. Literals and comments are masked, so 'Lemon Drop' does not match DROP."""
    if (
        not re.match(r"[\s(]*(SELECT|WITH)\b", statement.code, re.IGNORECASE)
        or ";" in statement.code
    ):
        raise Refused("Only a single SELECT or WITH query may be run.")
    if keyword := re.search(
        rf"\b({'|'.join(WRITE_KEYWORDS)}|MERGE|INTO)\b", statement.code, re.IGNORECASE
    ):
        raise Refused(f"{keyword[0].upper()} is not allowed: statements may only read.")
    if _SANDBOX_ESCAPE_PATTERN.search(" ".join([statement.code, *statement.names])):
        raise Refused("Statements may not call code outside SQL.")


def _referenced_relations(plan: JavaObject) -> Iterator[str]:
    """Yield the views and other data sources referenced by an analyzed plan, including its subqueries."""
    node_name = plan.nodeName()
    if node_name == "View":
        yield plan.desc().identifier().unquotedString()
        return
    children = plan.children()
    subqueries = plan.subqueries()
    if children.isEmpty() and node_name not in _SOURCELESS_PLAN_NODES:
        yield node_name
    for subplan in chain(_iter_scala_seq(children), _iter_scala_seq(subqueries)):
        yield from _referenced_relations(subplan)


def _iter_scala_seq(sequence: JavaObject) -> Iterator[JavaObject]:
    return map(sequence.apply, range(sequence.size()))


def _is_postgres_integer(operand: JavaObject) -> bool:
    """Return whether the operand is an implicit Spark cast of a value that is an integer in PostgreSQL.

    PostgreSQL types SUM(bigint) and EXTRACT as numeric, so they are excluded.
    """
    if operand.nodeName() != "Cast" or not operand.isTagsEmpty():
        return False
    value = operand.child()
    is_numeric = value.nodeName() == "Extract" or (
        value.nodeName() == "AggregateExpression"
        and value.aggregateFunction().nodeName() == "Sum"
        and value.aggregateFunction().child().dataType().typeName() == "long"
    )
    return value.dataType().typeName() in _INTEGER_TYPES and not is_numeric


def _integer_spans_in_expression(expression: JavaObject) -> Iterator[tuple[int, int]]:
    node_name = expression.nodeName()
    if node_name == "SubtractDates" or (
        node_name == "Divide"
        and all(map(_is_postgres_integer, _iter_scala_seq(expression.children())))
    ):
        origin = expression.origin()
        if origin.startIndex().isDefined():
            yield origin.startIndex().get(), origin.stopIndex().get() + 1
    for child in _iter_scala_seq(expression.children()):
        yield from _integer_spans_in_expression(child)


def _integer_spans_in_plan(plan: JavaObject) -> Iterator[tuple[int, int]]:
    """Yield the SQL text spans of integer divisions and date subtractions. Detecting them requires resolved types."""
    if plan.nodeName() != "View":
        for expression in _iter_scala_seq(plan.expressions()):
            yield from _integer_spans_in_expression(expression)
        for subplan in chain(
            _iter_scala_seq(plan.children()), _iter_scala_seq(plan.subqueries())
        ):
            yield from _integer_spans_in_plan(subplan)


class SqlSandbox:
    """An isolated Spark session that exposes the five relations to queries in the dashboard's SQL dialect.

    With ``for_many``, the two views are materialized up front and sorted by timestamp, so statements don't repeat
    the joins and date filters benefit from data skipping.
    """

    def __init__(self, spark: SparkSession, data_dir: str, for_many: bool = False):
        self.session = clone_session(spark, _SESSION_CONFIG)
        tables = {
            table: read_table(self.session, data_dir, table)
            for table in STORED_RELATIONS.values()
        }
        views = build_views(tables)
        if for_many:
            sorted_views = views["ai_orders"].sort("created_at"), views[
                "ai_order_items"
            ].sort("order_created_at")
            views = dict(
                zip(
                    views,
                    run_concurrently(
                        spark, *(partial(stage, view) for view in sorted_views)
                    ),
                )
            )
        register_temp_views(
            {name: tables[table] for name, table in STORED_RELATIONS.items()} | views
        )

    def _resolve(self, sql: str, *internal_views: str) -> DataFrame:
        try:
            df = self.session.sql(sql)
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                raise Refused(_DISALLOWED_RELATION_MESSAGE) from None
            raise
        relations = set(
            _referenced_relations(df._jdf.queryExecution().analyzed())
        ) - set(internal_views)
        if relations - set(RELATIONS):
            raise Refused(_DISALLOWED_RELATION_MESSAGE)
        if not relations:
            raise Refused(
                f"A statement must read at least one of: {', '.join(RELATIONS)}."
            )
        return df

    def _with_whole_results(self, sql: str, *internal_views: str) -> DataFrame:
        df = self._resolve(sql, *internal_views)
        for start, end in _integer_spans_in_plan(df._jdf.queryExecution().analyzed()):
            if not (sql[:start].endswith(_INTEGER_CAST_PREFIX) and sql[end] == ")"):
                return self._with_whole_results(
                    f"{sql[:start]} {_INTEGER_CAST_PREFIX}{sql[start:end]}){sql[end:]}",
                    *internal_views,
                )
        return df

    def _checked(
        self, text: str, prefix: str = "", alias: str = "", *internal_views: str
    ) -> DataFrame:
        statement = Statement(text)
        _validate_keywords(statement)
        # Spark executes commands eagerly, so wrap the statement in parentheses, where only a query is valid.
        sql = f"{prefix}(\n{statement.for_spark()}\n){alias}"
        return (
            self._with_whole_results
            if re.search("[-/]", statement.code)
            else self._resolve
        )(sql, *internal_views)

    def query(self, text: str) -> DataFrame:
        """Return the result as a lazy DataFrame. Raises ``Refused``, ``UnsupportedSqlError`` or a Spark error."""
        return self._checked(text)

    def query_for_each(
        self, text: str, params_df: DataFrame, key_column: str
    ) -> DataFrame:
        """Like ``query``, but evaluate the statement for each row of ``params_df`` using a lateral join.

        The statement may reference the columns of ``params_df``, which must belong to the sandbox's session.
        ``key_column`` is the first column of the result.
        """
        view_name = f"arguments_{uuid.uuid4().hex}"

        def build_lateral_join(df: DataFrame) -> DataFrame:
            register_temp_views({view_name: df})
            return self._checked(
                text,
                f"SELECT {view_name}.{key_column}, result.* FROM {view_name}, LATERAL ",
                " result",
                view_name,
            )

        # Pre-cast string parameters that are compared with times or numbers, or Spark would cast them for every row pair.
        analyzed_plan = (
            build_lateral_join(params_df)._jdf.queryExecution().analyzed().toString()
        )
        cast_types = {
            name: data_type
            for name, data_type in _CAST_ARGUMENT_PATTERN.findall(analyzed_plan)
            if name in params_df.columns
        }
        return build_lateral_join(
            params_df.withColumns(
                {
                    name: F.col(name).cast(data_type)
                    for name, data_type in cast_types.items()
                }
            )
        )

    def submit(self, text: str) -> StatementResult:
        """Execute a statement eagerly. Rejections and failures are returned as error messages."""
        try:
            return StatementResult(checkpoint(self.query(text)), None)
        except STATEMENT_ERRORS as error:
            return StatementResult(None, format_error(error))


def gated_sql_query(
    spark: SparkSession, data_dir: str, text: str = CATEGORY_ATTACH_RATES_SQL
) -> DataFrame:
    """Run a statement in the sandbox. The default query computes category attach rates by city.

    Raises ``ValueError`` with the sandbox's error message if the statement is rejected or fails.
    """
    result_df, error = SqlSandbox(spark, data_dir).submit(text)
    if error:
        raise ValueError(error)
    return result_df
