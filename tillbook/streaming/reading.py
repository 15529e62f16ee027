"""Read streaming output tables from another job while the streams are running."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.warehouse import Warehouse
from tillbook.streaming import ingest, payments, sales, worklist
from tillbook.streaming.live_table import LiveTable

LIVE_TABLES = {
    spec.name: spec
    for spec in (
        ingest.RAW_DATA,
        ingest.UNREADABLE_FILES,
        ingest.LIVE_ORDERS,
        ingest.REJECTED_VERSIONS,
        sales.HOURLY_SALES,
        sales.CANCELLATION_ALERTS,
        payments.ORDER_PAYMENTS,
        worklist.UNCATALOGUED_ITEMS,
    )
}


def read_live_table(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a live table as of its last committed batch. Safe to call while the stream is running."""
    if name not in LIVE_TABLES:
        raise ValueError(
            f"Unknown live table {name!r}; expected one of {', '.join(LIVE_TABLES)}."
        )
    return LiveTable(Warehouse(spark, output_dir), LIVE_TABLES[name]).read()
