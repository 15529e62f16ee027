"""Data quality checks on raw channel documents, before any load rules are applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions import codes
from tillbook.functions.basics import first_matching_label, alias_columns, null_to_zero
from tillbook.functions.json_values import parse_json_map, json_type
from tillbook.model import FULFILLMENT_METHODS, STATUSES
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import (
    with_columns_evaluated_once,
    parse_valid_documents,
    with_parsed_columns,
)
from tillbook.plans.documents import all_versions, latest_versions, parse_document_parts
from tillbook.sources.channels import square
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import read_table


def square_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each Square order with its completed payments, including payments with no matching order."""
    raw_df = read_table(spark, data_dir, "raw_data").filter(
        F.col("source_name") == square.CHANNEL.name
    )
    documents = parse_valid_documents(
        latest_versions(raw_df, "order", "payment"), "data", square.settlement.shape
    )
    is_order = F.col("entity_type") == "order"
    amount = F.col("settlement.amount")
    order_id = F.when(is_order, F.col("source_entity_id")).otherwise(
        F.col("settlement.settled_order_id")
    )
    outcome = first_matching_label(
        {
            "no_order": F.col("order_total").isNull(),
            "no_payment": F.col("payment_count") == 0,
            "underpaid": F.col("paid_total") < F.col("order_total"),
            "overpaid": F.col("paid_total") > F.col("order_total"),
        }
    )
    return (
        with_columns_evaluated_once(
            documents, settlement=square.settlement.of("document")
        )
        .filter(order_id.isNotNull())
        .groupBy(order_id.alias("source_order_id"))
        .agg(
            *alias_columns(
                order_total=F.max(F.when(is_order, amount)),
                payment_count=F.count_if(~is_order),
                paid_total=null_to_zero(F.sum(F.when(~is_order, amount))),
            )
        )
        .withColumn("outcome", outcome.otherwise("matched"))
    )


def source_value_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw status and fulfillment code, with its mapped value and whether that value is canonical."""
    headers = parse_document_parts(
        all_versions(read_table(spark, data_dir, "raw_data"), "order"), "header"
    )
    raw_codes = F.create_map(
        F.lit("status"),
        "header.status_code",
        F.lit("fulfillment"),
        "header.fulfillment_code",
    )
    counts = (
        headers.filter(F.col("unreadable").isNull())
        .select("source_name", F.explode(raw_codes).alias("field_name", "raw_value"))
        .groupBy("source_name", "field_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    is_status = F.col("field_name") == "status"
    source = F.col("source_name")
    code = F.col("raw_value")
    mapped = F.when(is_status, codes.status(source, code)).otherwise(
        codes.fulfillment_method(source, code)
    )
    is_canonical = F.when(is_status, mapped.isin(*STATUSES)).otherwise(
        mapped.isin(*FULFILLMENT_METHODS)
    )
    return counts.select(
        "source_name",
        "field_name",
        "raw_value",
        *alias_columns(mapped_value=mapped, canonical=is_canonical),
        "row_count"
    )


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields of raw documents: JSON type, frequency, and first and last seen timestamps."""
    group_keys = ["source_name", "entity_type"]
    documents = with_parsed_columns(
        read_table(spark, data_dir, "raw_data"), entries=parse_json_map("data")
    )
    profile = checkpoint(
        documents.filter(F.col("entries").isNotNull())
        .select(
            *group_keys,
            "created_at",
            F.posexplode_outer("entries").alias("position", "field_name", "value")
        )
        .groupBy(
            *group_keys, "field_name", json_type(F.col("value")).alias("json_type")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
            F.count_if(null_to_zero("position") == 0).alias("documents"),
        )
    )
    totals = profile.groupBy(*group_keys).agg(F.sum("documents").alias("documents"))
    field_stats = join_aggregate(
        profile.filter(F.col("field_name").isNotNull()).drop("documents"),
        totals,
        group_keys,
    )
    return field_stats.withColumn(
        "presence", F.col("row_count") / F.col("documents")
    ).drop("documents")
