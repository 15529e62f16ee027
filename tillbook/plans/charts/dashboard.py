"""Build and store the standard dashboard: for each chart type, a single chart or one per account or site."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import evaluate_once
from tillbook.operators.merging import latest_per_key
from tillbook.operators.rows import with_columns_evaluated_once, union_all
from tillbook.plans import sales
from tillbook.plans.charts import frames
from tillbook.plans.charts.building import POINTS_PER_PAGE, build_documents
from tillbook.session import run_concurrently
from tillbook.sources.warehouse import Warehouse

_MONEY_TYPE = "decimal(18,2)"
_PAGE_SUFFIX_PATTERN = r'(?s),"page":\d+,"data":\[.*'


def _build_standard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    site_sales = sales.sales_by_location(spark, data_dir)
    daily_revenue = sales.daily_revenue_first_week(spark, data_dir)
    channel_shares = sales.channel_revenue_share(spark, data_dir)
    scorecard = frames.chart_location_table(spark, data_dir)
    bar_data = frames.chart_grouped_bars(spark, data_dir)
    line_data = frames.chart_multi_line(spark, data_dir)
    latest_cards = latest_per_key(
        frames.chart_revenue_cards(spark, data_dir), ["location_name"], ["week_start"]
    )
    site_axes = {"xAxis": "location_name", "yAxis": "revenue_dollars"}
    line_axes = {
        "xAxis": "order_date",
        "series": line_data.drop("account_id", "order_date").columns,
    }
    card_roles = {
        "label": "location_name",
        "value": "value_dollars",
        "change": "change_percent",
    }
    chart_specs = [
        (site_sales, "bar", "Revenue by site", site_axes),
        (site_sales, "bar-horizontal", "Revenue by site", site_axes),
        (
            daily_revenue,
            "line",
            "Revenue in the first week",
            {"xAxis": "order_date", "yAxis": "revenue_dollars"},
        ),
        (
            channel_shares,
            "pie",
            "Revenue by channel",
            {"nameKey": "source_name", "valueKey": "revenue_dollars"},
        ),
        (
            bar_data,
            "bar-grouped",
            "Revenue by site and channel",
            {"xAxis": "location_name", "series": bar_data.columns[1:]},
        ),
        (
            line_data,
            "line-multi",
            "Daily revenue by fulfillment",
            line_axes,
            "account_id",
        ),
        (
            scorecard,
            "table",
            "Site scorecard",
            {"columns": scorecard.columns},
            None,
            ["row_no"],
        ),
        (
            latest_cards,
            "card",
            "Revenue in the latest week",
            card_roles,
            "location_name",
        ),
    ]
    return union_all(
        run_concurrently(
            spark, *(partial(build_documents, *spec) for spec in chart_specs)
        )
    )


def _point_total_dollars() -> Column:
    """Return a point's plotted amount in dollars: its single value, or the sum across its series."""
    value_keys = F.ifnull("series", F.array(F.coalesce("yAxis", "valueKey")))
    value_keys = F.when(
        F.col("type").isin("card", "table"), F.lit(["value_dollars", "revenue_dollars"])
    ).otherwise(value_keys)

    def sum_amounts(values: Column) -> Column:
        amounts = F.array_compact(
            F.transform(
                value_keys, lambda key: F.try_element_at(values, key).cast(_MONEY_TYPE)
            )
        )
        return F.aggregate(
            amounts,
            F.lit(0).cast(_MONEY_TYPE),
            lambda acc, amount: (acc + amount).cast(_MONEY_TYPE),
        )

    return evaluate_once(F.parse_json("point").cast("map<string,variant>"), sum_amounts)


def explode_chart_points(documents: DataFrame) -> DataFrame:
    """Explode stored documents into one row per data point, with its chart's ``settings``."""
    schema = "type string, yAxis string, valueKey string, series array<string>, change double, data array<string>"
    settings = F.regexp_replace("document", _PAGE_SUFFIX_PATTERN, "}")
    parsed = with_columns_evaluated_once(
        documents, chart=F.from_json("document", schema), settings=settings
    )
    parsed = parsed.select("chart_type", "subject", "page", "settings", "chart.*")
    return parsed.select("*", F.posexplode("data").alias("place", "point")).select(
        "chart_type",
        "subject",
        ((F.col("page") - 1) * POINTS_PER_PAGE + F.col("place") + 1).alias("point_no"),
        _point_total_dollars().alias("dollars"),
        "change",
        "point",
        "settings",
    )


def chart_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standard dashboard's charts to ``chart_documents`` and return the data points read back from it."""
    return explode_chart_points(
        Warehouse(spark, output_dir).replace(
            "chart_documents", _build_standard_documents(spark, data_dir)
        )
    )
