"""Definitions of ``ai_orders`` and ``ai_order_items``.

Both are plain joins over table scans, so Spark can prune unused columns (skipping metadata
parsing when possible) and split partitions that are skewed by location or order.
The locations table is broadcast when small enough, to avoid shuffling orders for the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import TEXT
from tillbook.operators.rows import broadcast_if_small, with_json_fields

CLEAN_TABLES = ("pos_locations", "pos_orders", "pos_order_items")

# Metadata keys exposed as top-level columns in the orders view.
METADATA_COLUMNS = (
    "payment_type",
    "card_brand",
    "delivery_fee",
    "service_fee",
    "commission",
    "business_date",
    "server_name",
    "revenue_center",
)
_ORDER_COLUMNS = (
    "order_id",
    "source_name",
    "source_order_id",
    "created_at",
    "closed_at",
    "status",
    "fulfillment_method",
    "subtotal",
    "tax_amount",
    "tip_amount",
    "total_amount",
)
_LINE_COLUMNS = (
    "order_item_id",
    "order_id",
    "source_name",
    "item_name",
    "quantity",
    "unit_price",
    "total_price",
    "category",
)


def _location_dimension(locations: DataFrame, *columns: str) -> DataFrame:
    dimension = locations.select(
        "location_id",
        *(F.col(column).alias(f"location_{column}") for column in columns),
    )
    return broadcast_if_small(dimension, locations)


def orders_view(
    orders: DataFrame, locations: DataFrame, promoted_keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join orders to locations and extract the standard and promoted metadata keys as string columns."""
    joined = orders.join(
        _location_dimension(locations, "name", "city", "state"), "location_id"
    )
    keys = (*METADATA_COLUMNS, *promoted_keys)
    flattened = with_json_fields(joined, "metadata", dict.fromkeys(keys, TEXT))
    metadata = (F.col("fields")[key].alias(key) for key in keys)
    return flattened.select(
        *_ORDER_COLUMNS, "location_name", "location_city", "location_state", *metadata
    )


def order_items_view(
    lines: DataFrame, orders: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return the lines of orders at known locations, enriched with order and location attributes."""
    order_details = orders.join(
        _location_dimension(locations, "name", "city"), "location_id"
    ).select(
        "order_id",
        F.col("created_at").alias("order_created_at"),
        F.col("status").alias("order_status"),
        "fulfillment_method",
        "location_name",
        "location_city",
    )
    return lines.join(order_details, "order_id").select(
        *_LINE_COLUMNS, *order_details.columns[1:]
    )


def build_views(
    tables: Mapping[str, DataFrame], promoted_keys: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build both views from the three clean tables and return them keyed by view name."""
    locations = tables["pos_locations"]
    orders = tables["pos_orders"]
    return {
        "ai_orders": orders_view(orders, locations, promoted_keys),
        "ai_order_items": order_items_view(
            tables["pos_order_items"], orders, locations
        ),
    }


def register_temp_views(views: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temp view, replacing any existing view with the same name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
