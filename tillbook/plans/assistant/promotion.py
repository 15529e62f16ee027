"""Promote frequently queried metadata keys to columns of the orders view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import make_struct
from tillbook.operators.merging import earliest_per_key
from tillbook.plans.assistant.sql_log import extract_metadata_key_usage
from tillbook.plans.gold.lasting import save_view_definitions
from tillbook.plans.gold.views import orders_view, register_temp_views
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse

_MAX_VIEW_COLUMNS = 1600


def keys_to_promote(
    messages: DataFrame, existing_columns: list[str], min_share: float
) -> DataFrame:
    """Return usage statistics for each ``metadata_key`` read by at least ``min_share`` of the messages that read any key.

    Column names are case-insensitive, so a key is skipped if, ignoring case, it collides with an existing column or
    with a qualifying key that sorts before it.
    """
    key_usage = checkpoint(
        extract_metadata_key_usage(messages)
        .select("metadata_key", "message_id")
        .distinct()
    )
    key_counts = key_usage.groupBy("metadata_key").agg(
        F.count("*").alias("message_count")
    )
    share = F.try_divide(
        "message_count", key_usage.agg(F.count_distinct("message_id")).scalar()
    )
    qualifying_keys = key_counts.withColumns(
        {"message_share": share, "name": F.lower("metadata_key")}
    ).filter(
        (F.col("message_share") >= min_share)
        & ~F.col("name").isin([name.lower() for name in existing_columns])
    )
    return earliest_per_key(qualifying_keys, ["name"], ["metadata_key"]).drop("name")


def promote_metadata_fields(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_share: float = 0.2,
) -> DataFrame:
    """Publish ``ai_orders`` with a string column per frequently queried metadata key, and return their non-null values.

    The keys and their usage statistics are written to ``promoted_fields``, and the keys are also saved with the
    warehouse's view definitions. They are derived only from the log, so reruns are idempotent. The orders table is
    not modified.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    orders = warehouse.read("pos_orders")
    locations = warehouse.read("pos_locations")
    promoted_fields = keys_to_promote(
        warehouse.read("chat_messages"),
        orders_view(orders, locations).columns,
        min_share,
    )
    keys = sorted(
        row.metadata_key
        for row in warehouse.replace("promoted_fields", promoted_fields).take(
            _MAX_VIEW_COLUMNS
        )
    )
    if len(keys) == _MAX_VIEW_COLUMNS:
        raise ValueError(
            f"A share of {min_share} would promote more keys than a view can have columns."
        )
    save_view_definitions(warehouse, keys)
    view = orders_view(orders, locations, keys)
    register_temp_views({"ai_orders": view})
    fields = F.array(
        *(
            make_struct(field_name=F.lit(key), field_value=F.col(f"`{key}`"))
            for key in keys
        )
    )
    fields = F.inline(
        fields.cast("array<struct<field_name: string, field_value: string>>")
    )
    unpivoted_df = view.select("order_id", "source_name", fields).filter(
        F.col("field_value").isNotNull()
    )
    return unpivoted_df.select("order_id", "field_name", "source_name", "field_value")
