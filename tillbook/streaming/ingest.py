"""Streaming upserts that keep the raw and orders tables up to date without waiting for a batch load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.model import ENTITY_KEY, ORDER_KEY, TABLE_SCHEMAS
from tillbook.operators.merging import latest_per_key
from tillbook.plans.documents import VERSION_ORDER, all_versions, parse_document_parts
from tillbook.plans.extract import entities
from tillbook.plans.load import conform
from tillbook.session import run_concurrently
from tillbook.sources.folders import Folder
from tillbook.sources.landing import (
    restore_new_exports,
    read_exports_stream,
    with_archived_names,
)
from tillbook.sources.warehouse import Warehouse, read_table
from tillbook.streaming.live_table import LiveTableSpec, LiveTable
from tillbook.streaming.running import (
    REPLAY_BATCHES,
    StreamingJob,
    compute_bytes_per_batch,
    cached,
    start,
    stream_table,
)

_RAW_COLUMNS = {
    **TABLE_SCHEMAS["raw_data"],
    "occurrences": "bigint",
    "first_arrived": "timestamp",
}
_ORDER_COLUMNS = {
    "source_name": "string",
    "source_order_id": "string",
    "raw_id": "bigint",
    "source_location_id": "string",
    **{name: TABLE_SCHEMAS["pos_orders"][name] for name in conform.ORDER_VALUE_COLUMNS},
    "order_id": "string",
    "location_id": "string",
    "landed_at": "timestamp",
}


def _merge_entities(rows: DataFrame) -> DataFrame:
    aggregates = alias_columns(
        all_occurrences=F.sum("occurrences"), earliest_arrival=F.min("first_arrived")
    )
    latest_df = latest_per_key(
        rows.select(*_RAW_COLUMNS), ENTITY_KEY, entities.ARRIVAL_ORDER, *aggregates
    )
    return latest_df.withColumns(
        {
            "occurrences": F.col("all_occurrences"),
            "first_arrived": F.col("earliest_arrival"),
        }
    )


RAW_DATA = LiveTableSpec("raw_data", _RAW_COLUMNS, _merge_entities)
UNREADABLE_FILES = LiveTableSpec("unreadable_files", TABLE_SCHEMAS["unreadable_files"])


def ingest_exports(
    files_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    archive: DataFrame | None = None,
) -> StreamingJob:
    """Upsert entities from a stream of export files into ``raw_data``, quarantining bad files in ``unreadable_files``.

    The latest version is chosen by file arrival time, not processing time. Micro-batches cannot assign
    IDs in arrival order, so ``raw_id`` is a hash of the entity key. Files restored from an
    ``archive`` are quarantined under their original source and file names.
    """
    raw_table = LiveTable(warehouse, RAW_DATA)
    quarantine = LiveTable(warehouse, UNREADABLE_FILES)
    tracking_columns = {
        "raw_id": F.xxhash64(*ENTITY_KEY),
        "occurrences": F.lit(1),
        "first_arrived": F.col("created_at"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            entities_df = _merge_entities(
                entities.explode_entities(parsed_df).withColumns(tracking_columns)
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: raw_table.upsert(entities_df, batch_id),
                lambda: quarantine.upsert(
                    with_archived_names(
                        entities.get_unreadable_files(parsed_df), archive
                    ),
                    batch_id,
                ),
            )

    return start(
        entities.parse_feed_files(files_df),
        process_batch,
        [raw_table, quarantine],
        interval,
    )


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay archived export files as a stream, and return each entity's latest version and arrival statistics."""
    warehouse = Warehouse(spark, output_dir)
    archive = read_table(spark, data_dir, "feed_files")
    landing = Folder(spark, f"{warehouse.root}/landing")
    restore_new_exports(archive, landing.path)
    files_df = read_exports_stream(
        spark, landing.path, compute_bytes_per_batch(landing, batches)
    )
    raw_df = (
        ingest_exports(files_df, warehouse, archive=archive)
        .finish()
        .withColumnRenamed("created_at", "last_arrived")
    )
    return raw_df.select(
        *ENTITY_KEY,
        "file_id",
        "element_no",
        "occurrences",
        "first_arrived",
        "last_arrived",
        "data",
    )


def stream_order_versions(
    warehouse: Warehouse, batches: int, session: SparkSession | None = None
) -> DataFrame:
    """Return the raw table's order rows as a stream."""
    is_order = F.col("entity_type") == "order"
    return stream_table(
        warehouse,
        "raw_data",
        lambda df: df.filter(is_order),
        "orders_inbox",
        batches,
        session,
    )


def _merge_orders(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.select(*_ORDER_COLUMNS), ORDER_KEY, VERSION_ORDER)


LIVE_ORDERS = LiveTableSpec("live_orders", _ORDER_COLUMNS, _merge_orders)
REJECTED_VERSIONS = LiveTableSpec("rejected_versions", TABLE_SCHEMAS["quarantine"])


def upsert_orders(
    raw_df: DataFrame,
    locations_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingJob:
    """Upsert the latest valid version of each order from a stream of raw rows into ``live_orders``.

    Each version is validated independently. Invalid versions go to ``rejected_versions`` and leave the
    previous valid version in place.
    """
    orders_table = LiveTable(warehouse, LIVE_ORDERS)
    quarantine = LiveTable(warehouse, REJECTED_VERSIONS)
    is_rejected = F.col("reason").isNotNull()
    derived_columns = {
        "order_id": conform.new_order_id(),
        "step": F.lit("orders"),
        "data": F.when(is_rejected, F.col("data")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            conform.validate_orders(batch_df, locations_df).withColumns(derived_columns)
        ) as validated_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: orders_table.upsert(
                    _merge_orders(validated_df.filter(~is_rejected)), batch_id
                ),
                lambda: quarantine.upsert(validated_df.filter(is_rejected), batch_id),
            )

    return start(
        parse_document_parts(all_versions(raw_df, "order"), "header"),
        process_batch,
        [orders_table, quarantine],
        interval,
    )


def stream_orders_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream the raw table's order versions into a validated, deduplicated orders table."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    orders_df = upsert_orders(
        stream_order_versions(warehouse, batches),
        warehouse.read("pos_locations"),
        warehouse,
    ).finish()
    return orders_df.drop("order_id", "location_id", "landed_at")
