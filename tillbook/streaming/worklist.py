"""Streaming curation worklist of item IDs that appear in orders but are missing from the item catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.model import ITEM_KEY
from tillbook.plans.documents import all_versions, parse_document_parts
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.ingest import stream_order_versions
from tillbook.streaming.live_table import LiveTableSpec, LiveTable
from tillbook.streaming.running import (
    REPLAY_BATCHES,
    StreamingJob,
    cached,
    start,
    create_stateful_session,
)

_SALE_KEY = [*ITEM_KEY, "source_entity_id"]
_SEEN_AT_COLUMNS = {"first_seen": "timestamp", "last_seen": "timestamp"}
_WORKLIST_COLUMNS = {
    **dict.fromkeys(ITEM_KEY, "string"),
    "order_count": "bigint",
    **_SEEN_AT_COLUMNS,
}


def _merge_worklist(rows: DataFrame) -> DataFrame:
    agg_exprs = alias_columns(
        order_count=F.sum("order_count"),
        first_seen=F.min("first_seen"),
        last_seen=F.max("last_seen"),
    )
    return rows.groupBy(*ITEM_KEY).agg(*agg_exprs)


UNCATALOGUED_ITEMS = LiveTableSpec(
    "uncatalogued_items", _WORKLIST_COLUMNS, _merge_worklist
)


def track_uncatalogued(
    raw_df: DataFrame,
    catalog_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingJob:
    """Maintain ``uncatalogued_items`` with the order count and first/last seen timestamps of each uncatalogued item.

    The state store tracks each (item, order) pair, so an order resent in a later micro-batch is counted only once.
    """
    worklist_table = LiveTable(warehouse, UNCATALOGUED_ITEMS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            worklist_table.upsert(_merge_worklist(cached_df), batch_id)

    # current_timestamp() is fixed per micro-batch, so a sale is new if all its records share the same batch_time.
    is_new = (F.min("batch_time") == F.max("batch_time")).cast("long")
    sales_df = (
        parse_document_parts(all_versions(raw_df, "order"), "mentions")
        .select(
            "source_name",
            "source_entity_id",
            "landed_at",
            F.explode("mentions.item_id").alias("item_id"),
        )
        .filter(F.col("item_id").isNotNull())
        .join(catalog_df, ITEM_KEY, "left_anti")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_SALE_KEY)
        .agg(
            *alias_columns(
                order_count=is_new,
                first_seen=F.min("landed_at"),
                last_seen=F.max("landed_at"),
            )
        )
    )
    return start(
        sales_df,
        process_batch,
        [worklist_table],
        trigger_interval,
        output_mode="update",
    )


def stream_uncatalogued_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream raw order versions into the curation worklist and return the items still missing from the catalog."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    raw_df = stream_order_versions(
        warehouse, batches, create_stateful_session(warehouse.read("raw_data"))
    )
    catalog_df = warehouse.read("item_catalog")
    return (
        track_uncatalogued(raw_df, catalog_df, warehouse)
        .finish()
        .join(catalog_df, ITEM_KEY, "left_anti")
    )
