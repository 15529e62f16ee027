"""The item catalog, which maps each channel's item ids to a cleaned name and category."""

from tillbook.plans.catalog.building import (
    build_item_catalog,
    clean_categories,
    clean_item_names,
    first_seen_menu_items,
    promote_item_catalog,
    square_variations,
)
from tillbook.plans.catalog.matching import product_match_groups, similar_item_names
from tillbook.plans.catalog.suggestions import suggest_item_categories
from tillbook.plans.catalog.verification import (
    catalog_coverage,
    catalog_verification_summary,
    verify_item_catalog,
)

__all__ = [
    "build_item_catalog",
    "catalog_coverage",
    "catalog_verification_summary",
    "clean_categories",
    "clean_item_names",
    "first_seen_menu_items",
    "product_match_groups",
    "promote_item_catalog",
    "similar_item_names",
    "square_variations",
    "suggest_item_categories",
    "verify_item_catalog",
]
