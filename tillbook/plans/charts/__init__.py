"""Chart-ready DataFrames for the dashboard, their stored JSON documents, and document validation."""

from tillbook.plans.charts.dashboard import chart_documents
from tillbook.plans.charts.documents import chart_config_validation
from tillbook.plans.charts.frames import (
    chart_grouped_bars,
    chart_location_table,
    chart_multi_line,
    chart_revenue_cards,
)

__all__ = [
    "chart_config_validation",
    "chart_documents",
    "chart_grouped_bars",
    "chart_location_table",
    "chart_multi_line",
    "chart_revenue_cards",
]
