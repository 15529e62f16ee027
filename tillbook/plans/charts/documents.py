"""Schema and validation for the JSON chart documents stored with chat messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import first_matching_label, null_to_empty
from tillbook.functions.json_values import VARIANT, string
from tillbook.operators.rows import parse_valid_documents
from tillbook.sources.warehouse import read_table

# Chart types that the dashboard supports, and the settings that each reference a single data point key.
CHART_TYPES = (
    "bar",
    "bar-horizontal",
    "bar-grouped",
    "line",
    "line-multi",
    "pie",
    "card",
    "table",
)
KEY_SETTINGS = ("xAxis", "yAxis", "nameKey", "valueKey")

_CHART_SCHEMA = {
    **dict.fromkeys(("type", "title", *KEY_SETTINGS), VARIANT),
    "series": [VARIANT],
    "data": ["map<string,string>"],
}


def _validation_status(chart: Column) -> Column:
    required_keys = F.concat(
        F.array(*(chart[setting] for setting in KEY_SETTINGS)),
        F.ifnull(chart["series"], F.array()),
    )

    def has_missing_key(point: Column) -> Column:
        return F.exists(
            required_keys, lambda key: ~F.map_contains_key(point, string(key))
        )

    return first_matching_label(
        {
            "bad_type": ~null_to_empty(string(chart["type"])).isin(*CHART_TYPES),
            "no_title": string(chart["title"]).isNull(),
            "bad_data": chart["data"].isNull()
            | F.exists(chart["data"], lambda point: point.isNull()),
            "missing_key": F.exists(chart["data"], has_missing_key),
        }
    ).otherwise("ok")


def validate_charts(messages: DataFrame) -> DataFrame:
    """Return the chart type, point count and validation status (an error code or 'ok') for each message with a chart."""
    chart = F.col("document.chart")
    return (
        parse_valid_documents(
            messages.filter(F.col("metadata").isNotNull()),
            "metadata",
            {"chart": _CHART_SCHEMA},
        )
        .filter(chart.isNotNull())
        .select(
            "message_id",
            string(chart["type"]).alias("chart_type"),
            F.array_size(chart["data"]).alias("point_count"),
            _validation_status(chart).alias("verdict"),
        )
        .distinct()
    )


def chart_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every chart in the chat log against the chart schema and its own data."""
    return validate_charts(read_table(spark, data_dir, "chat_messages"))
