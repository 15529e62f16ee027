"""Gold layer: two denormalized views queried by analysts and the assistant, and exported for account owners."""

from tillbook.plans.gold.exports import export_owner_sales
from tillbook.plans.gold.jobs import feeds_to_gold, gold_order_items, gold_orders
from tillbook.plans.gold.lasting import publish_lasting_views

__all__ = [
    "export_owner_sales",
    "feeds_to_gold",
    "gold_order_items",
    "gold_orders",
    "publish_lasting_views",
]
