"""Analytics on the clean tables: approximate aggregates, market basket analysis, forecasting and site clustering."""

from tillbook.plans.insights.baskets import frequent_item_sets
from tillbook.plans.insights.forecast import forecast_daily_revenue
from tillbook.plans.insights.rush_hours import cluster_sites_by_hours
from tillbook.plans.insights.sketches import (
    approx_best_sellers,
    approx_category_reach,
    approx_order_value_quantiles,
)

__all__ = [
    "approx_best_sellers",
    "approx_category_reach",
    "approx_order_value_quantiles",
    "cluster_sites_by_hours",
    "forecast_daily_revenue",
    "frequent_item_sets",
]
