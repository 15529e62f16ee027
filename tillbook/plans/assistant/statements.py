"""Build an answer plan for each request and generate its SQL in the dashboard's dialect.

A plan specifies a ``measure`` and the dimensions for the result's ``label`` and ``series`` columns. Its statement is
scoped to the requesting account's locations and returns the same rows that ``figures`` computes for all plans in batch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import case_when, first_matching_label, null_to_zero
from tillbook.model import COMPLETED
from tillbook.operators.rows import with_columns_evaluated_once
from tillbook.plans.assistant.wording import FILTER_PATTERNS
from tillbook.plans.sales.products import BEVERAGE_KEYWORDS

INTEGER_CENTS_PATTERN = "^-?[0-9]{1,18}$"
TIME_DIMENSIONS = ("hour", "weekday", "day", "week", "month", "period")

_COMMISSION_SQL = f"CASE WHEN regexp_like(o.metadata->>'commission', '{INTEGER_CENTS_PATTERN}') THEN o.metadata->>'commission' END"
_ORDER_MEASURES = {
    "revenue": "ROUND(SUM(total_amount) / 100.0, 2)",
    "tax": "ROUND(SUM(tax_amount) / 100.0, 2)",
    "tips": "ROUND(SUM(tip_amount) / 100.0, 2)",
    "commission": f"ROUND(SUM(COALESCE(({_COMMISSION_SQL})::bigint, 0)) / 100.0, 2)",
    "average": "ROUND(SUM(total_amount) / (100.0 * COUNT(*)), 2)",
    "orders": "COUNT(*)",
    "peak_hour": "mode() WITHIN GROUP (ORDER BY EXTRACT(HOUR FROM o.created_at))",
}
_LINE_MEASURES = {
    "revenue": "ROUND(SUM(total_price) / 100.0, 2)",
    "units": "SUM(quantity)",
}
_DIMENSIONS = {
    "hour": "to_char(o.created_at, 'HH24:00')",
    "weekday": "to_char(o.created_at, 'ID Dy')",
    "day": "DATE(o.created_at)",
    "week": "DATE(date_trunc('week', o.created_at))",
    "month": "to_char(o.created_at, 'YYYY-MM')",
    "item": "item_name",
    "category": "category",
    "payment": "o.metadata->>'payment_type'",
    "channel": "o.source_name",
    "method": "fulfillment_method",
    "site": "l.name",
    "city": "l.city",
}
_ORDERS_JOIN_SQL = "orders o JOIN locations l USING (location_id)"
_SITE_KIND_PREDICATE = "l.name ILIKE '%' || {} || '%'"
_DISH_PREDICATE = "right(' ' || trim(split_part(lower(item_name), ' (', 1)), length({}) + 1) = ' ' || {}"
_BEVERAGE_PREDICATE = " OR ".join(
    f"category ILIKE '%{keyword}%'" for keyword in BEVERAGE_KEYWORDS
)
_TITLES = {
    "revenue": "Revenue ($)",
    "tax": "Tax ($)",
    "tips": "Tips ($)",
    "commission": "Commission ($)",
    "average": "Average order value ($)",
    "orders": "Orders",
    "units": "Units sold",
    "peak_hour": "Peak hour (UTC)",
}


def _resolve_requests(requests: DataFrame) -> DataFrame:
    """Flatten request fields into columns, resolve the measure and dimensions, and filter out unsupported requests."""
    group_by, measure, label_by, series_by = map(
        F.col, ("by", "measure", "label_by", "series_by")
    )

    def has_multiple_values(*fields: str) -> Column:
        return sum(null_to_zero(F.array_size(field)) for field in fields) > 1

    multi_value_flags = {
        name: has_multiple_values(name) for name in (*FILTER_PATTERNS, "dish")
    } | {
        "site": has_multiple_values("site", "kind") & F.col("site").isNotNull(),
        "kind": has_multiple_values("kind") & F.col("site").isNull(),
        "period": has_multiple_values("periods"),
    }
    dimensions = F.array_distinct(
        F.array_compact(
            F.array(
                group_by,
                *(F.when(multi_value_flags[name], name) for name in multi_value_flags),
            )
        )
    )
    default_measure = F.when(F.col("figure.status").isNotNull(), "orders").otherwise(
        "revenue"
    )
    df = with_columns_evaluated_once(
        requests.select("answer_id", "account_id", "request.*", "request.layout.*"),
        dimensions=dimensions,
        label_by=F.get(dimensions, 0),
        series_by=F.get(dimensions, 1),
        measure=F.coalesce("figure.measure", "hint", default_measure),
        status=F.ifnull("figure.status", F.lit(COMPLETED)),
        ranked=F.col("rank").isNotNull(),
    )
    is_product_request = (
        F.ifnull(group_by.isin("item", "category") | F.col("drinks"), F.lit(False))
        | F.col("dish").isNotNull()
    )
    df = with_columns_evaluated_once(
        df, on_lines=is_product_request | (measure == "units")
    )
    has_valid_periods = F.forall(
        "periods",
        lambda period: F.ifnull(period["first"] <= period["last"], F.lit(False)),
    )
    return df.filter(
        (F.size("dimensions") <= 2)
        & (~F.col("on_lines") | measure.isin(*_LINE_MEASURES))
        & F.when(F.col("ranked"), label_by.isNotNull() & series_by.isNull()).otherwise(
            F.col("count").isNull()
        )
        & F.ifnull(has_valid_periods, F.lit(True))
    ).drop("figure", "hint", "layout", "by", "dimensions")


def _map_column_values(mapping: Mapping[str, str], column_name: str) -> Column:
    return case_when(
        (F.col(column_name) == key, value) for key, value in mapping.items()
    )


def _format_template(template: str, *values: Column) -> Column:
    """Replace each {} in the template with the corresponding value. Return null if any value is null."""
    parts = map(F.lit, template.split("{}"))
    return F.concat(
        next(parts), *(fragment for pair in zip(values, parts) for fragment in pair)
    )


def _quote_literal(value: Column) -> Column:
    return _format_template(
        "'{}'", F.replace(value.cast("string"), F.lit("'"), F.lit("''"))
    )


def _format_and_join(array_column: str, template: str, separator: str) -> Column:
    """Render the template for each array element, substituting it as a SQL literal for every {}, and join the results."""
    fragments = F.transform(
        array_column,
        lambda value: _format_template(
            template, *[_quote_literal(value)] * template.count("{}")
        ),
    )
    return F.array_join(fragments, separator)


def _where_clause(period: Column) -> Column:
    site_predicate = F.concat_ws(
        " OR ",
        _format_and_join("site", "lower(trim(l.name)) = {}", " OR "),
        _format_and_join("kind", _SITE_KIND_PREDICATE, " OR "),
    )
    return F.concat_ws(
        " AND ",
        _format_template(
            "l.account_id = {} AND status = {}",
            _quote_literal(F.col("account_id")),
            _quote_literal(F.col("status")),
        ),
        _format_template(
            "DATE(o.created_at) BETWEEN {} AND {}",
            _quote_literal(period["first"]),
            _quote_literal(period["last"]),
        ),
        _format_template("({})", F.nullif(site_predicate, F.lit(""))),
        *(
            _format_template(
                f"{_DIMENSIONS[name]} IN ({{}})", _format_and_join(name, "{}", ", ")
            )
            for name in FILTER_PATTERNS
        ),
        *(
            _format_template(
                f"({_DIMENSIONS[name]} IN ({{}})) IS NOT TRUE",
                _format_and_join(f"not_{name}", "{}", ", "),
            )
            for name in FILTER_PATTERNS
        ),
        _format_template("({})", _format_and_join("dish", _DISH_PREDICATE, " OR ")),
        F.when(F.col("drinks"), f"({_BEVERAGE_PREDICATE})"),
        F.when(F.col("label_by") == "item", "item_name <> ''"),
        F.when(F.col("label_by") == "payment", f"{_DIMENSIONS['payment']} IS NOT NULL"),
    )


def _select_sql(period: Column) -> Column:
    def build_dimension_sql(column_name: str) -> Column:
        request_dimensions = {
            "period": _quote_literal(period["name"]),
            "kind": _format_template(
                "CASE {} END",
                _format_and_join("kind", f"WHEN {_SITE_KIND_PREDICATE} THEN {{}}", " "),
            ),
            "dish": _format_template(
                "CASE {} END",
                _format_and_join("dish", f"WHEN {_DISH_PREDICATE} THEN {{}}", " "),
            ),
        }
        return _map_column_values(request_dimensions | _DIMENSIONS, column_name)

    uses_order_items = F.col("on_lines")
    measure_sql = F.when(
        uses_order_items, _map_column_values(_LINE_MEASURES, "measure")
    ).otherwise(_map_column_values(_ORDER_MEASURES, "measure"))
    group_keys = F.when(F.col("series_by").isNotNull(), "1, 2").when(
        F.col("label_by").isNotNull(), "1"
    )
    return F.concat_ws(
        " ",
        F.lit("SELECT"),
        _format_template("{} AS label,", build_dimension_sql("label_by")),
        _format_template("{} AS series,", build_dimension_sql("series_by")),
        _format_template(f"{{}} AS value FROM {_ORDERS_JOIN_SQL}", measure_sql),
        F.when(uses_order_items, "JOIN order_items i USING (order_id)"),
        _format_template("WHERE {}", _where_clause(period)),
        _format_template("GROUP BY {}", group_keys),
    )


def periods_or_all_time() -> Column:
    """Return a plan's periods, defaulting to a single null period that represents all time."""
    return F.ifnull("periods", F.array(F.get("periods", 0)))


def is_ordered_by_value() -> Column:
    """Return true for rankings and for breakdowns by a single non-time dimension, which have no natural order."""
    return F.col("ranked") | (
        ~F.col("label_by").isin(*TIME_DIMENSIONS) & F.col("series_by").isNull()
    )


def _statement_sql() -> Column:
    value_sort_keys = F.when(F.col("rank") == "bottom", "2, 1").otherwise("2 DESC, 1")
    sort_keys = F.when(is_ordered_by_value(), value_sort_keys).when(
        F.col("label_by").isNotNull(), "1"
    )
    union_sql = F.array_join(
        F.transform(periods_or_all_time(), _select_sql), " UNION ALL "
    )
    return F.concat_ws(
        " ",
        union_sql,
        _format_template("ORDER BY {}", sort_keys),
        _format_template("LIMIT {}", F.col("count").cast("string")),
    )


def _chart_type() -> Column:
    measure = F.col("measure")
    label_by = F.col("label_by")
    has_series = F.col("series_by").isNotNull()
    is_time_series = label_by.isin("day", "week", "month") & ~F.col("ranked")
    return first_matching_label(
        {
            "card": label_by.isNull(),
            "line-multi": is_time_series & has_series,
            "bar-grouped": has_series,
            "table": measure == "peak_hour",
            "line": is_time_series,
            "pie": label_by.isin("payment", "channel")
            & (measure != "average")
            & F.col("count").isNull(),
            "bar-horizontal": label_by == "item",
        }
    ).otherwise("bar")


def _chart_title() -> Column:
    """Build a chart title that shows how the question was interpreted, including its date ranges."""
    date_ranges = F.transform(
        "periods", lambda period: F.concat_ws(" to ", period["first"], period["last"])
    )
    return F.concat_ws(
        " ",
        _map_column_values(_TITLES, "measure"),
        F.nullif(F.col("status"), F.lit(COMPLETED)),
        _format_template("for {}", F.initcap(F.array_join("dish", ", "))),
        _format_template("by {}", F.col("label_by")),
        _format_template("({} {})", F.col("rank"), F.col("count").cast("string")),
        _format_template("from {}", F.array_join(date_ranges, " and ")),
    )


def plan_answers(requests: DataFrame) -> DataFrame:
    """Build a plan with a ``statement``, ``chart_type`` and ``title`` for each ``answer_id``'s ``request``.

    Requests that the tables cannot answer are dropped, such as tax by item, an invalid date,
    or a ranking without a dimension.
    """
    return _resolve_requests(requests).withColumns(
        {
            "statement": _statement_sql(),
            "chart_type": _chart_type(),
            "title": _chart_title(),
        }
    )
