"""Structured Streaming jobs that update tables incrementally as files and rows arrive.

Late data is never dropped, and results are independent of batch boundaries, read order and restarts.
Each module has a function that starts a query on any stream with the expected schema, and an entry
point that runs it over a stored table until all available data is processed. When rerun with the same
``output_dir``, an entry point resumes from its checkpoint and processes only the new rows.
"""

from tillbook.streaming.ingest import stream_feed_ingest, stream_orders_upsert
from tillbook.streaming.payments import stream_order_payments
from tillbook.streaming.sales import stream_cancellation_alerts, stream_hourly_sales
from tillbook.streaming.worklist import stream_uncatalogued_items

__all__ = [
    "stream_cancellation_alerts",
    "stream_feed_ingest",
    "stream_hourly_sales",
    "stream_order_payments",
    "stream_orders_upsert",
    "stream_uncatalogued_items",
]
