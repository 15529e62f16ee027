"""Merge logic for the load steps. Each step takes the existing table and returns its updated contents.

New rows get ids derived from their natural keys, so the steps are idempotent. Each output row
has an ``action``: 'inserted', 'updated' or 'kept'.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, stable_uuid
from tillbook.model import LOCATION_KEY, ORDER_KEY, TABLE_SCHEMAS
from tillbook.operators.merging import update
from tillbook.operators.rows import union_all
from tillbook.plans.load import conform
from tillbook.sources.channels.layout import DETAIL_TYPES

_LINE_KEY = ["order_id", "source_order_item_id"]


def upsert_locations(
    existing: DataFrame, accepted: DataFrame, account_id: str, run_at: Column
) -> DataFrame:
    """Upsert accepted locations, updating every matching row and assigning new locations to ``account_id``."""
    incoming = accepted.select(
        *LOCATION_KEY, *conform.LOCATION_VALUE_COLUMNS, run_at.alias("updated_at")
    )
    inserted = incoming.join(
        existing.select(*LOCATION_KEY).distinct(), LOCATION_KEY, "left_anti"
    ).withColumns(
        {
            "location_id": stable_uuid(F.lit("location"), *LOCATION_KEY),
            "account_id": F.lit(account_id),
            "created_at": run_at,
            "action": F.lit("inserted"),
        }
    )
    return update(existing, incoming, LOCATION_KEY).unionByName(inserted)


def upsert_orders(
    existing: DataFrame, accepted: DataFrame, run_at: Column
) -> list[DataFrame]:
    """Upsert accepted orders, updating every matching row while preserving its id and metadata.

    Returns existing and inserted orders separately, so the metadata step can reuse the existing orders' partitioning.
    """
    columns = [
        *ORDER_KEY,
        "location_id",
        *conform.ORDER_VALUE_COLUMNS,
        run_at.alias("record_updated_at"),
    ]
    insert_defaults = alias_columns(
        metadata=F.lit(None).cast("string"),
        record_created_at=run_at,
        action=F.lit("inserted"),
    )
    inserted = accepted.filter(~F.col("is_stored")).select(
        *columns, "order_id", *insert_defaults
    )
    return [
        update(existing, accepted.filter("is_stored").select(*columns), ORDER_KEY),
        inserted,
    ]


def upsert_lines(
    existing: DataFrame,
    accepted: DataFrame,
    catalog: DataFrame,
    price_list: DataFrame,
    run_at: Column,
) -> DataFrame:
    """Upsert order lines, replacing all existing lines for each incoming key with all incoming lines for that key.

    ``new_order`` holds the source order id if the line's order wasn't stored before this load.
    """
    new_source_order_id = F.when(~F.col("is_stored"), F.col("source_order_id"))
    orders = accepted.select(
        "source_name", "order_id", new_source_order_id.alias("new_order"), "lines"
    )
    incoming_keys = orders.select(
        "order_id",
        F.explode("lines.source_order_item_id").alias("source_order_item_id"),
    )
    # For a small load Spark runs this semi join first, and then shuffles only the lines that are replaced.
    matched_keys = (
        existing.groupBy(*_LINE_KEY)
        .agg(F.min("record_created_at").alias("first_loaded_at"))
        .join(incoming_keys, _LINE_KEY, "left_semi")
    )
    upserted = (
        conform.explode_order_lines(orders, catalog, price_list)
        .join(matched_keys, _LINE_KEY, "left")
        .withColumns(
            {
                "order_item_id": stable_uuid(
                    F.lit("line"), *_LINE_KEY, F.col("line_no").cast("string")
                ),
                "record_created_at": F.ifnull("first_loaded_at", run_at),
                "record_updated_at": run_at,
                "action": F.when(
                    F.col("first_loaded_at").isNull(), "inserted"
                ).otherwise("updated"),
            }
        )
    )
    unchanged = existing.join(incoming_keys, _LINE_KEY, "left_anti").withColumn(
        "action", F.lit("kept")
    )
    return union_all([unchanged, upserted]).select(
        *existing.columns, "action", "new_order"
    )


def refresh_metadata(
    order_dfs: list[DataFrame], accepted: DataFrame, raw: DataFrame, run_at: Column
) -> list[DataFrame]:
    """Overwrite each order's metadata in full, unless all of its incoming metadata fields are null."""
    metadata = F.to_json(F.struct(*DETAIL_TYPES), {"ignoreNullFields": "true"})
    updates = (
        conform.with_metadata_fields(
            accepted.select(*ORDER_KEY, "order_id", "details"), raw
        )
        .dropna("all", subset=list(DETAIL_TYPES))
        .select(
            *ORDER_KEY,
            "order_id",
            metadata.alias("metadata"),
            run_at.alias("record_updated_at")
        )
    )
    return [
        update(
            df.select(*TABLE_SCHEMAS["pos_orders"]),
            updates,
            ORDER_KEY,
            only_same="order_id",
        )
        for df in order_dfs
    ]
