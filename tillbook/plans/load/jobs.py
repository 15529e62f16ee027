"""Entry points that run load steps and return their results.

Every load also writes rejected documents to ``quarantine`` and its counts to ``load_report``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero
from tillbook.functions.json_values import TEXT
from tillbook.model import LOCATION_KEY, ORDER_KEY, TABLE_SCHEMAS
from tillbook.operators.rows import with_json_fields
from tillbook.plans.documents import latest_versions, parse_document_parts
from tillbook.plans.load import conform
from tillbook.plans.load.run import STEPS, UNASSIGNED_ACCOUNT, run_load
from tillbook.sources.warehouse import Warehouse


def _id_if_stored(id_column: str) -> Column:
    return (
        F.when(F.col("action") == "inserted", "")
        .otherwise(F.col(id_column))
        .alias(f"stored_{id_column}")
    )


def transform_locations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account_id: str = UNASSIGNED_ACCOUNT,
) -> DataFrame:
    """Upsert raw locations into the locations table, assigning new ones to ``account_id``."""
    locations = run_load(
        Warehouse(spark, output_dir, data_dir), ["locations"], account_id
    )["pos_locations"]
    return locations.select(
        *LOCATION_KEY,
        _id_if_stored("location_id"),
        "action",
        *conform.LOCATION_VALUE_COLUMNS,
    )


def transform_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw orders at known locations into the orders table."""
    orders = run_load(Warehouse(spark, output_dir, data_dir), ["orders"])["pos_orders"]
    return orders.select(
        *ORDER_KEY,
        _id_if_stored("order_id"),
        "action",
        "location_id",
        *conform.ORDER_VALUE_COLUMNS,
    )


def transform_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw order lines into the order lines table, all-or-nothing per order.

    Lines of an order that isn't stored yet get the ``order_id`` that the orders step will assign to it.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    lines = run_load(warehouse, ["order_items"])["pos_order_items"]
    orders = warehouse.read_or_empty("pos_orders").select("order_id", "source_order_id")
    return lines.join(orders, "order_id", "left").select(
        "source_name",
        F.ifnull("source_order_id", "new_order").alias("source_order_id"),
        F.when(F.col("new_order").isNull(), F.col("order_id"))
        .otherwise("")
        .alias("stored_order_id"),
        "source_order_item_id",
        "action",
        *conform.LINE_VALUE_COLUMNS,
    )


def transform_order_metadata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored orders' metadata from their raw orders and payments."""
    orders = run_load(Warehouse(spark, output_dir, data_dir), ["metadata"])[
        "pos_orders"
    ]
    metadata_keys = F.when(
        F.col("fields").isNotNull(),
        F.sort_array(F.array_distinct(F.json_object_keys("metadata"))),
    )
    return with_json_fields(
        orders, "metadata", {"payment_type": TEXT, "commission": TEXT}
    ).select(
        "order_id",
        (F.col("action") == "updated").alias("replaced"),
        F.concat_ws(",", metadata_keys).alias("metadata_keys"),
        "fields.payment_type",
        "fields.commission",
        "metadata",
    )


def transform_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    steps: Sequence[str] = STEPS,
    account_id: str = UNASSIGNED_ACCOUNT,
) -> DataFrame:
    """Run the given load steps (all by default) and count documents, loaded rows and errors per step and source."""
    return run_load(Warehouse(spark, output_dir, data_dir), steps, account_id)[
        "load_report"
    ]


def silver_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    account_id: str = UNASSIGNED_ACCOUNT,
) -> DataFrame:
    """Rebuild the clean tables from the raw table alone and return totals per location."""
    tables = run_load(
        Warehouse(spark, output_dir, data_dir), account_id=account_id, from_scratch=True
    )
    line_totals = (
        tables["pos_order_items"]
        .groupBy("order_id")
        .agg(*alias_columns(lines=F.count("*"), price=F.sum("total_price")))
    )
    measures = {
        "order_count": F.count("*"),
        "total_amount": F.sum("total_amount"),
        "orders_with_metadata": F.count("metadata"),
        "line_count": F.sum("lines"),
        "line_total": F.sum("price"),
    }
    totals = (
        tables["pos_orders"]
        .join(line_totals, "order_id", "left")
        .groupBy("location_id")
        .agg(*alias_columns(**measures))
    )
    return (
        tables["pos_locations"]
        .join(totals, "location_id", "left")
        .select(
            *LOCATION_KEY,
            F.col("name").alias("location_name"),
            *(null_to_zero(name).alias(name) for name in measures),
        )
    )


def quarantine_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the documents that a load against the stored locations would reject, without loading anything.

    Each is listed under the first step that rejects it. They are written with their raw payload
    to the table ``rejected_documents``, and counted per source, step and reason in ``rejection_counts``.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    raw = warehouse.read("raw_data")
    locations = conform.validate_locations(raw).withColumn("step", F.lit("locations"))
    parsed = parse_document_parts(latest_versions(raw, "order"), "header", "lines")
    orders = (
        conform.validate_orders(parsed, warehouse.read("pos_locations"))
        .withColumn(
            "step", F.when(F.col("reason").isNull(), "order_items").otherwise("orders")
        )
        .transform(conform.judge_lines)
    )
    validated = locations.select(*TABLE_SCHEMAS["quarantine"]).union(
        orders.select(*TABLE_SCHEMAS["quarantine"])
    )
    rejected = warehouse.replace(
        "rejected_documents", validated.filter(F.col("reason").isNotNull())
    )
    counts = rejected.groupBy("source_name", "step", "reason").agg(
        F.count("*").alias("documents")
    )
    warehouse.replace("rejection_counts", counts)
    return rejected.drop("data")
