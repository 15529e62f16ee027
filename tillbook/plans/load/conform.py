"""Rules for validating raw documents and conforming them to the common model.

Validation failures are recorded rather than raised: every document keeps its row and gets a rejection
``reason``, which is null if it is valid. An invalid document therefore never fails the job.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import codes
from tillbook.functions.basics import (
    any_null,
    first_matching_label,
    null_to_empty,
    stable_uuid,
)
from tillbook.functions.clock import parse_instant
from tillbook.functions.money import unit_price
from tillbook.model import ITEM_KEY, LOCATION_KEY, ORDER_KEY, UNKNOWN_CATEGORY
from tillbook.operators.merging import latest_per_key, join_aggregate
from tillbook.operators.rows import broadcast_if_small, parse_valid_documents
from tillbook.plans.documents import (
    VERSION_ORDER,
    latest_versions,
    parse_document_parts,
)
from tillbook.sources.channels import square
from tillbook.sources.channels.layout import ADDRESS_COLUMNS, DETAIL_TYPES

AMOUNT_COLUMNS = ["subtotal", "tax_amount", "tip_amount", "total_amount"]
LOCATION_VALUE_COLUMNS = ["name", *ADDRESS_COLUMNS, "timezone"]
ORDER_VALUE_COLUMNS = [
    "created_at",
    "closed_at",
    "status",
    "fulfillment_method",
    *AMOUNT_COLUMNS,
]
LINE_VALUE_COLUMNS = ["item_name", "category", "quantity", "unit_price", "total_price"]
_TENDER_VALUE_COLUMNS = ["payment_type", "card_brand", "entry_method"]


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return validated.filter(F.col("reason").isNull())


def new_order_id() -> Column:
    """Return a deterministic id for a new order, consistent across batch and streaming loads."""
    return stable_uuid(F.lit("order"), *ORDER_KEY)


def validate_locations(raw: DataFrame) -> DataFrame:
    """Conform each location's latest document to the common schema and add its rejection ``reason``."""
    locations = parse_document_parts(
        latest_versions(raw, "location"), "location"
    ).select("*", "location.*")
    validation_error = F.when(any_null("name", *ADDRESS_COLUMNS), "missing_required")
    return locations.withColumns(
        {
            "source_location_id": F.col("source_entity_id"),
            "reason": F.ifnull("unreadable", validation_error),
        }
    ).drop("location")


@cache
def _order_columns() -> dict[str, Column]:
    header = F.col("header")
    source = F.col("source_name")
    return {
        "source_order_id": F.col("source_entity_id"),
        "source_location_id": header["source_location_id"],
        "created_at": parse_instant(header["created_text"]),
        "closed_at": parse_instant(header["closed_text"]),
        "status": codes.status(source, header["status_code"]),
        "fulfillment_method": codes.fulfillment_method(
            source, header["fulfillment_code"]
        ),
        **{name: header[name] for name in AMOUNT_COLUMNS},
    }


def validate_orders(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Conform each order's ``header`` to the common schema and add its ``location_id`` and rejection ``reason``.

    Locations are deduplicated by keeping the most recently updated row.
    """
    location_versions = locations.select(*LOCATION_KEY, "updated_at", "location_id")
    location_ids = latest_per_key(
        location_versions, LOCATION_KEY, ["updated_at", "location_id"]
    ).drop("updated_at")
    location_ids = broadcast_if_small(location_ids, locations)
    has_invalid_closed_at = (
        F.col("header.closed_text").isNotNull() & F.col("closed_at").isNull()
    )
    validation_error = first_matching_label(
        {
            "missing_required": any_null("source_location_id", "header.created_text")
            | F.col("header.incomplete"),
            "bad_value": any_null("created_at", *AMOUNT_COLUMNS)
            | has_invalid_closed_at,
            "unknown_location": F.col("location_id").isNull(),
        }
    )
    orders_with_location = join_aggregate(
        orders.withColumns(_order_columns()), location_ids, LOCATION_KEY, "left"
    )
    return orders_with_location.withColumn(
        "reason", F.ifnull("unreadable", validation_error)
    ).drop("header")


def judge_lines(orders: DataFrame) -> DataFrame:
    """Validate each order's ``lines`` and set ``reason`` if it is still null. One invalid line rejects them all.

    Lines are validated before the array is exploded, which avoids a shuffle.
    """
    validation_error = first_matching_label(
        {
            "missing_item_id": F.exists(
                "lines",
                lambda line: any_null(line["item_id"], line["source_order_item_id"]),
            ),
            "bad_quantity": F.exists(
                "lines", lambda line: any_null(line["quantity"], line["total_price"])
            ),
        }
    )
    return orders.withColumn("reason", F.ifnull("reason", validation_error))


def explode_order_lines(
    orders: DataFrame, catalog: DataFrame, price_list: DataFrame | None = None
) -> DataFrame:
    """Explode ``lines`` into rows, keeping the other order columns and adding the catalog name and category.

    The unit price is the line's stated price, falling back to a non-zero price from ``price_list``
    and then to the line total divided by the quantity.
    """
    order_columns = [name for name in orders.columns if name != "lines"]
    exploded = orders.select(
        *order_columns, F.posexplode("lines").alias("position", "line")
    )
    lines = exploded.select(
        *order_columns, (F.col("position") + 1).alias("line_no"), "line.*"
    )
    if price_list is None:
        products = catalog.withColumn("price", F.lit(None).cast("bigint"))
    else:
        products = catalog.join(
            price_list.filter(F.col("price") != 0), ITEM_KEY, "full"
        )
    return (
        join_aggregate(lines, products, ITEM_KEY, "left")
        .withColumns(
            {
                "item_name": null_to_empty("name"),
                "category": F.ifnull("category", F.lit(UNKNOWN_CATEGORY)),
                "unit_price": F.coalesce(
                    "stated_price",
                    "price",
                    unit_price(F.col("total_price"), F.col("quantity")),
                ),
            }
        )
        .select(*order_columns, "line_no", "source_order_item_id", *LINE_VALUE_COLUMNS)
    )


def _latest_tenders(raw: DataFrame) -> DataFrame:
    payments = latest_versions(
        raw.filter(F.col("source_name") == square.CHANNEL.name), "payment"
    )
    tenders = (
        parse_valid_documents(payments, "data", square.tender.shape)
        .withColumn("tender", square.tender.of("document"))
        .select("source_name", *VERSION_ORDER, "tender.*")
        .filter(F.col("source_order_id").isNotNull())
    )
    return latest_per_key(tenders, ORDER_KEY, VERSION_ORDER).select(
        *ORDER_KEY, *_TENDER_VALUE_COLUMNS
    )


def with_metadata_fields(orders: DataFrame, raw: DataFrame) -> DataFrame:
    """Flatten ``details`` into columns. A Square order's payment fields come from its last ingested payment."""
    detail_columns = {name: F.col(f"details.{name}") for name in DETAIL_TYPES}
    payment_columns = {
        name: F.ifnull(detail_columns[name], name) for name in _TENDER_VALUE_COLUMNS
    }
    return (
        orders.join(_latest_tenders(raw), ORDER_KEY, "left")
        .withColumns({**detail_columns, **payment_columns})
        .drop("details")
    )
