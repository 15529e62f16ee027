"""Data quality checks for the raw and clean layers, and deduplication of reloaded orders."""

from tillbook.plans.quality.backlog import load_backlog
from tillbook.plans.quality.clean_tables import (
    item_price_identity,
    location_agreement,
    order_total_reconciliation,
    referential_orphans,
    silver_schema_violations,
)
from tillbook.plans.quality.raw_documents import (
    raw_field_profile,
    source_value_coverage,
    square_payment_reconciliation,
)
from tillbook.plans.quality.reloads import dedupe_reloaded_orders

__all__ = [
    "dedupe_reloaded_orders",
    "item_price_identity",
    "load_backlog",
    "location_agreement",
    "order_total_reconciliation",
    "raw_field_profile",
    "referential_orphans",
    "silver_schema_violations",
    "source_value_coverage",
    "square_payment_reconciliation",
]
