"""Parameterized sales reports for business owners."""

from tillbook.plans.sales.channels import (
    average_order_value_by_channel,
    channel_revenue_share,
    delivery_fee_economics,
    delivery_vs_dine_in,
    payment_method_popularity,
)
from tillbook.plans.sales.periods import (
    daily_revenue_first_week,
    delivery_order_trend,
    hourly_sales_on_date,
    relative_period_sales,
    sales_on_date,
)
from tillbook.plans.sales.products import (
    beverage_sales_by_location,
    category_revenue_ranking,
    cross_channel_price_gap,
    top_items_at_malls,
    top_selling_items,
)
from tillbook.plans.sales.sites import (
    best_location,
    downtown_vs_airport,
    downtown_vs_university_daily,
    franchise_sales_rollup,
    local_day_sales,
    peak_hours_by_location,
    sales_by_location,
    takeout_orders_by_location,
)

__all__ = [
    "average_order_value_by_channel",
    "best_location",
    "beverage_sales_by_location",
    "category_revenue_ranking",
    "channel_revenue_share",
    "cross_channel_price_gap",
    "daily_revenue_first_week",
    "delivery_fee_economics",
    "delivery_order_trend",
    "delivery_vs_dine_in",
    "downtown_vs_airport",
    "downtown_vs_university_daily",
    "franchise_sales_rollup",
    "hourly_sales_on_date",
    "local_day_sales",
    "payment_method_popularity",
    "peak_hours_by_location",
    "relative_period_sales",
    "sales_by_location",
    "sales_on_date",
    "takeout_orders_by_location",
    "top_items_at_malls",
    "top_selling_items",
]
