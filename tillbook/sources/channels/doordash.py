"""DoorDash parsers. A single export file contains stores and flat orders with their totals and fees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import any_null, present
from tillbook.functions.json_values import (
    AMOUNT,
    BOOLEAN,
    INTEGER,
    TEXT,
    integer,
    integer_or_zero,
)
from tillbook.sources.channels import layout

FEE_FIELDS = ("delivery_fee", "service_fee", "commission", "merchant_payout")


@layout.field_parser(
    store_id=TEXT,
    created_at=TEXT,
    pickup_time=TEXT,
    delivery_time=TEXT,
    order_status=TEXT,
    order_fulfillment_method=TEXT,
    order_subtotal=AMOUNT,
    tax_amount=AMOUNT,
    dasher_tip=AMOUNT,
    total_charged_to_consumer=AMOUNT,
)
def header(order: Column) -> Column:
    """Parse the order header. The tip is the only optional amount.

    The close time is the delivery time, falling back to the pickup time and then the creation time.
    """
    subtotal = order["order_subtotal"]
    tax = order["tax_amount"]
    total = order["total_charged_to_consumer"]
    return layout.build_order_header(
        location=order["store_id"],
        created=order["created_at"],
        closed=[order["delivery_time"], order["pickup_time"], order["created_at"]],
        status=order["order_status"],
        fulfillment=order["order_fulfillment_method"],
        subtotal=integer(subtotal),
        tax=integer(tax),
        tip=integer_or_zero(order["dasher_tip"]),
        total=integer(total),
        incomplete=any_null(subtotal, tax, total),
    )


def _parse_order_line(item: Column) -> Column:
    quantity = integer(item["quantity"])
    unit_price = integer(item["unit_price"])
    return layout.build_order_line(
        line_id=F.concat_ws("_", "source_entity_id", item["item_id"]),
        item_id=item["item_id"],
        quantity=quantity,
        unit=unit_price,
        total=F.try_multiply(quantity, unit_price),
    )


@layout.field_parser(
    order_items=[{"item_id": TEXT, "quantity": INTEGER, "unit_price": INTEGER}]
)
def lines(order: Column) -> Column:
    """Parse order lines. The source has no line IDs, so repeated items in an order get the same derived ID."""
    return F.transform(order["order_items"], _parse_order_line)


def _parse_product_ref(item: Column) -> Column:
    return layout.build_product_ref(item["item_id"], item["name"], item["category"])


@layout.field_parser(order_items=[{"item_id": TEXT, "name": TEXT, "category": TEXT}])
def mentions(order: Column) -> Column:
    """Extract product references. Each line includes the item name and category."""
    return F.transform(order["order_items"], _parse_product_ref)


@layout.field_parser(
    **dict.fromkeys(FEE_FIELDS, AMOUNT),
    pickup_time=TEXT,
    delivery_time=TEXT,
    contains_alcohol=BOOLEAN,
    is_catering=BOOLEAN,
)
def details(order: Column) -> Column:
    """Extract platform fees, pickup and delivery times, and the alcohol and catering flags."""
    return layout.build_order_details(
        **{fee: integer(order[fee]) for fee in FEE_FIELDS},
        pickup_time=present(order["pickup_time"]),
        delivery_time=present(order["delivery_time"]),
        contains_alcohol=order["contains_alcohol"],
        is_catering=order["is_catering"],
    )


CHANNEL = layout.Channel(
    name="doordash",
    export_files=("doordash_orders.json",),
    entity_arrays=(
        layout.EntityArray("stores", "location", "store_id"),
        layout.EntityArray("orders", "order", "external_delivery_id"),
    ),
    location=layout.build_location_parser(
        "street", "city", "state", "zip_code", "country"
    ),
    header=header,
    lines=lines,
    mentions=mentions,
    details=details,
)
