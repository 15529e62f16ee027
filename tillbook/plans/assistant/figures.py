"""Compute the metrics for all planned answers in one batch.

Each account's sales are aggregated to every grain its questions need, where a grain is the set of dimensions that a
question filters or groups by.
Questions are joined to these aggregates on account and grain, which avoids a table scan per question.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    case_when,
    alias_columns,
    null_to_empty,
    null_to_zero,
)
from tillbook.functions.clock import utc_date, utc_hour
from tillbook.functions.money import dollars
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import broadcast_if_small, union_all
from tillbook.plans.assistant.questions import dish_name
from tillbook.plans.assistant.statements import (
    INTEGER_CENTS_PATTERN,
    periods_or_all_time,
)
from tillbook.plans.assistant.wording import FILTER_PATTERNS
from tillbook.plans.sales.products import BEVERAGE_KEYWORDS

_ADDITIVE_MEASURES = ("orders", "revenue", "tax", "tips", "commission", "units")
# Maps each sales dimension to the (breakdowns, request filters) that require it.
_DIMENSIONS = {
    "site": (["site"], ["site", "kind"]),
    "city": (["city"], []),
    "day": (["day", "weekday", "week", "month"], ["periods"]),
    "hour": (["hour"], []),
    "item": (["item"], ["dish"]),
    "category": (["category"], ["drinks"]),
    **{name: ([name], [name, f"not_{name}"]) for name in FILTER_PATTERNS},
}
_SCOPE_COLUMNS = ["account_id", "status", "on_lines"]


def _sum_measures(df: DataFrame, *keys: Column | str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES)
    )


def _build_facts(
    locations: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    commission = F.get_json_object("metadata", "$.commission")
    dimension_columns = alias_columns(
        day=utc_date("created_at"),
        hour=utc_hour("created_at"),
        payment=F.get_json_object("metadata", "$.payment_type"),
        method=F.col("fulfillment_method"),
        channel=F.col("source_name"),
    )
    order_columns = alias_columns(
        orders=F.lit(1),
        revenue=F.col("total_amount"),
        tax=F.col("tax_amount"),
        tips=F.col("tip_amount"),
        commission=null_to_zero(
            F.when(commission.rlike(INTEGER_CENTS_PATTERN), commission).try_cast("long")
        ),
        on_lines=F.lit(False),
    )
    line_columns = alias_columns(
        item=F.col("item_name"), revenue=F.col("total_price"), units=F.col("quantity")
    )
    order_dimensions = orders.select(
        "order_id", "location_id", "status", *dimension_columns
    )
    line_facts = (
        lines.select("order_id", "category", *line_columns)
        .join(order_dimensions, "order_id")
        .drop("order_id")
    )
    order_facts = orders.select(
        "location_id", "status", *dimension_columns, *order_columns
    )
    facts = union_all([order_facts, line_facts.withColumn("on_lines", F.lit(True))])
    location_lookup = locations.select(
        "location_id", "account_id", F.col("name").alias("site"), "city"
    )
    return facts.join(broadcast_if_small(location_lookup, locations), "location_id")


def _grain() -> Column:
    def is_dimension_required(breakdowns: list[str], filters: list[str]) -> Column:
        required_for_peak_hour = (F.col("measure") == "peak_hour") & F.lit(
            "hour" in breakdowns
        )
        return F.greatest(
            required_for_peak_hour,
            F.col("label_by").isin(*breakdowns),
            *map(F.isnotnull, filters),
        )

    return F.struct(
        *(
            is_dimension_required(*usages).alias(name)
            for name, usages in _DIMENSIONS.items()
        )
    )


def _match_site_kind() -> Column:
    return F.get(F.filter("kind", lambda kind: F.lower("cell.site").contains(kind)), 0)


def _match_dish() -> Column:
    padded_name = F.format_string(" %s", dish_name("cell.item"))
    return F.get(
        F.filter(
            "dish", lambda dish: padded_name.endswith(F.format_string(" %s", dish))
        ),
        0,
    )


def _matches_filters() -> Column:
    """Return whether an aggregate's dimension values (``cell``) match a plan's filters."""
    cell, label_by = F.col("cell"), F.col("label_by")
    predicates = {
        "period": cell["day"].between(F.col("period.first"), F.col("period.last")),
        "dish": _match_dish().isNotNull(),
        "drinks": F.lower(cell["category"]).rlike("|".join(BEVERAGE_KEYWORDS)),
        **{name: F.array_contains(name, cell[name]) for name in FILTER_PATTERNS},
        **{
            f"not_{name}": ~F.array_contains(f"not_{name}", null_to_empty(cell[name]))
            for name in FILTER_PATTERNS
        },
    }
    matches_site = (
        F.array_contains("site", F.lower(F.trim(cell["site"])))
        | _match_site_kind().isNotNull()
    )
    is_label_missing = F.when(label_by == "item", cell["item"] == "").when(
        label_by == "payment", cell["payment"].isNull()
    )
    matches_predicates = reduce(
        and_, (F.isnull(field) | predicate for field, predicate in predicates.items())
    )
    return (
        (F.isnull("site") & F.isnull("kind") | matches_site)
        & matches_predicates
        & ~is_label_missing.otherwise(False)
    )


def _label(breakdown_col: str) -> Column:
    day = F.col("cell.day")
    labels = {name: F.col("cell")[name].cast("string") for name in _DIMENSIONS} | {
        "hour": F.format_string("%02d:00", "cell.hour"),
        "weekday": F.concat_ws(" ", F.weekday(day) + 1, F.dayname(day)),
        "week": F.trunc(day, "week").cast("string"),
        "month": F.left(day.cast("string"), F.lit(7)),
        "period": F.col("period.name"),
        "kind": _match_site_kind(),
        "dish": _match_dish(),
    }
    return case_when(
        (F.col(breakdown_col) == name, label) for name, label in labels.items()
    )


def compute_figures(
    plans: DataFrame, locations: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return ``answer_id``, ``label``, ``series`` and ``value`` rows for all plans, before any top-N limit is applied.

    The result is partitioned by ``answer_id``, so downstream per-answer operations need no shuffle.
    """
    plans = plans.withColumn("grain", _grain())
    measure = F.col("measure")
    grains = plans.groupBy(*_SCOPE_COLUMNS).agg(F.collect_set("grain").alias("grains"))
    facts_by_grain = join_aggregate(
        _build_facts(locations, orders, lines), grains, _SCOPE_COLUMNS
    ).withColumn("grain", F.explode("grains"))
    grain_dimensions = (
        F.when(F.col("grain")[name], F.col(name)).alias(name) for name in _DIMENSIONS
    )
    aggregates = _sum_measures(
        facts_by_grain, *_SCOPE_COLUMNS, "grain", *grain_dimensions
    )
    aggregates = aggregates.select(
        *_SCOPE_COLUMNS,
        "grain",
        *_ADDITIVE_MEASURES,
        F.struct(*_DIMENSIONS).alias("cell"),
    )
    matched = aggregates.join(
        plans.withColumn("period", F.explode(periods_or_all_time())),
        [*_SCOPE_COLUMNS, "grain"],
    ).filter(_matches_filters())

    group_keys = ["answer_id", "measure", "label", "series"]
    labelled = matched.withColumns(
        {"label": _label("label_by"), "series": _label("series_by")}
    )
    measure_amount = case_when(
        (measure == name, F.col(name)) for name in _ADDITIVE_MEASURES
    ).when(measure == "average", F.col("revenue"))
    hourly = labelled.groupBy(*group_keys, F.col("cell.hour").alias("hour")).agg(
        *alias_columns(
            amount=F.sum(measure_amount),
            orders=F.sum(F.when(measure.isin("average", "peak_hour"), F.col("orders"))),
        )
    )
    amount = F.sum("amount")
    measure_exprs = dict.fromkeys(
        ("revenue", "tax", "tips", "commission"), dollars(amount)
    ) | {
        "orders": amount,
        "units": amount,
        "average": F.round(F.try_divide(dollars(amount), F.sum("orders")), 2),
        "peak_hour": F.max_by("hour", F.struct("orders", -F.col("hour"))),
    }
    value = case_when(
        (measure == name, expr.cast("double")) for name, expr in measure_exprs.items()
    )
    return (
        hourly.repartition("answer_id")
        .groupBy(*group_keys)
        .agg(value.alias("value"))
        .drop("measure")
    )
