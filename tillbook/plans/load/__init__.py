"""Load raw documents into the clean location, order and order line tables."""

from tillbook.plans.load.jobs import (
    quarantine_records,
    silver_full_refresh,
    transform_all,
    transform_locations,
    transform_order_items,
    transform_order_metadata,
    transform_orders,
)
from tillbook.plans.load.previews import (
    conform_doordash_items,
    conform_doordash_orders,
    conform_square_items,
    conform_square_orders,
    conform_toast_items,
    conform_toast_orders,
    order_metadata_fields,
)

__all__ = [
    "conform_doordash_items",
    "conform_doordash_orders",
    "conform_square_items",
    "conform_square_orders",
    "conform_toast_items",
    "conform_toast_orders",
    "order_metadata_fields",
    "quarantine_records",
    "silver_full_refresh",
    "transform_all",
    "transform_locations",
    "transform_order_items",
    "transform_order_metadata",
    "transform_orders",
]
