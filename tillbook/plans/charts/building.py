"""Serialize any result DataFrame to the JSON chart documents that the dashboard stores and renders.

A document contains the chart settings and ordered data points. A chart with more than ``POINTS_PER_PAGE`` points is
paginated across documents with the same settings, which bounds row size without dropping any points.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_empty, make_struct
from tillbook.operators.ranking import with_row_number
from tillbook.operators.rows import values_to_df
from tillbook.plans.charts.documents import CHART_TYPES, KEY_SETTINGS

POINTS_PER_PAGE = 10_000

# Roles that must be mapped to a column, by chart type. Cards also accept an optional ``change`` role.
_REQUIRED_ROLES = {
    **dict.fromkeys(("bar", "bar-horizontal", "line"), ("xAxis", "yAxis")),
    **dict.fromkeys(("bar-grouped", "line-multi"), ("xAxis", "series")),
    "pie": ("nameKey", "valueKey"),
    "card": ("label", "value"),
    "table": ("columns",),
}
_CARD_ROLES = ("label", "value", "change")

Roles = Mapping[str, str | Sequence[str]]


def settings_json(**settings: Column) -> Column:
    """Serialize chart settings to a JSON document without data points, omitting null settings."""
    return F.to_json(make_struct(**settings), {"ignoreNullFields": "true"})


def page_data() -> Column:
    """Aggregate a page's JSON ``point`` values into a comma-separated ``data`` string, ordered by ``point_no``."""
    return F.concat_ws(
        ",", F.sort_array(F.collect_list(F.struct("point_no", "point")))["point"]
    ).alias("data")


def page_document() -> Column:
    """Build the JSON document for one ``page`` of a chart from its ``settings`` and ``data``."""
    json_prefix = F.substr("settings", F.lit(1), F.length("settings") - 1)
    return F.concat(
        json_prefix,
        F.lit(',"page":'),
        "page",
        F.lit(',"data":['),
        null_to_empty("data"),
        F.lit("]}"),
    )


def build_paged_documents(
    charts: DataFrame,
    points: DataFrame,
    join_key: str,
    page_points: int = POINTS_PER_PAGE,
) -> DataFrame:
    """Expand ``charts``, which has ``join_key`` and ``settings``, to one row per ``page`` with its ``document``.

    ``points`` has ``join_key``, a 1-based ``point_no`` and the ``point`` as JSON. A chart without points gets one page.
    """
    paged_points = points.withColumn(
        "page", F.ceil(F.col("point_no") / page_points)
    ).repartition(join_key, "page")
    pages = charts.join(
        paged_points.groupBy(join_key, "page").agg(page_data()), join_key, "left"
    )
    return (
        pages.fillna(1, ["page"]).withColumn("document", page_document()).drop("data")
    )


def _validate_roles(
    result: DataFrame, chart_type: str, roles: Roles, other_columns: Sequence[str]
) -> None:
    if chart_type not in CHART_TYPES:
        raise ValueError(
            f"Unknown chart type {chart_type!r}; expected one of {', '.join(CHART_TYPES)}."
        )
    required_roles = _REQUIRED_ROLES[chart_type]
    if set(roles) - ({"change"} if chart_type == "card" else set()) != set(
        required_roles
    ):
        raise ValueError(
            f"A {chart_type} chart takes the roles {', '.join(required_roles)}; got {', '.join(roles)}."
        )
    role_columns = [
        name
        for names in roles.values()
        for name in ([names] if isinstance(names, str) else names)
    ]
    if missing_columns := [
        name for name in (*role_columns, *other_columns) if name not in result.columns
    ]:
        raise ValueError(
            f"The result has no column {missing_columns[0]!r}; it has {', '.join(result.columns)}."
        )


def _role_setting(
    result: DataFrame, role: str, column_names: str | Sequence[str]
) -> Column:
    if role in _CARD_ROLES:
        return F.col("row")[column_names]
    if role == "columns":
        labels = {
            name: result.schema[name].metadata.get("label", name)
            for name in column_names
        }
        return F.array(
            *(
                make_struct(key=F.lit(name), label=F.lit(label))
                for name, label in labels.items()
            )
        )
    return F.lit(column_names if role in KEY_SETTINGS else list(column_names))


def build_documents(
    result: DataFrame,
    chart_type: str,
    title: str,
    roles: Roles,
    subject: str | None = None,
    order: Sequence[str] = (),
    page_points: int = POINTS_PER_PAGE,
) -> DataFrame:
    """Convert a result to rows of ``chart_type``, ``subject``, ``page`` and ``document``, with one data point per input row.

    ``roles`` maps the chart type's settings, such as xAxis or series, to columns; a card shows its first point's values.
    One chart is built per value of the ``subject`` column. Without it, one chart is built even if the result is empty.
    Points are sorted by ``order`` (default: the xAxis or nameKey column). An unknown type or column raises ``ValueError``.
    """
    _validate_roles(result, chart_type, roles, [*order, *filter(None, [subject])])
    order = order or [roles[role] for role in ("xAxis", "nameKey") if role in roles]
    subject_key = null_to_empty(F.col(subject).cast("string")) if subject else F.lit("")
    rows = result.select(subject_key.alias("subject"), F.struct("*").alias("row"))
    rows = rows.withColumn(
        "point", F.to_json("row", {"ignoreNullFields": "false", "timeZone": "UTC"})
    )
    points = with_row_number(
        rows,
        [*(F.col("row")[name] for name in order), "point"],
        "point_no",
        within="subject",
    )
    charts = points.filter(F.col("point_no") == 1)
    if not subject:
        charts = values_to_df(result.sparkSession, "subject", [""]).join(
            charts, "subject", "left"
        )
    settings = {
        role: _role_setting(result, role, names) for role, names in roles.items()
    }
    charts = charts.withColumn(
        "settings",
        settings_json(type=F.lit(chart_type), title=F.lit(title), **settings),
    )
    documents = build_paged_documents(
        charts.select("subject", "settings"), points, "subject", page_points
    )
    return documents.select(
        F.lit(chart_type).alias("chart_type"), "subject", "page", "document"
    )
