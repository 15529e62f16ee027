"""Square parsers. Locations, orders and payments are in separate files; order lines reference a menu export."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import codes
from tillbook.functions.basics import null_to_zero, present, make_struct
from tillbook.functions.json_values import (
    AMOUNT,
    TEXT,
    VARIANT,
    integer,
    integer_or_zero,
    string,
)
from tillbook.functions.money import sum_cents
from tillbook.sources.channels import layout

_MONEY_SCHEMA = {"amount": AMOUNT}


@layout.field_parser(
    location_id=TEXT,
    created_at=TEXT,
    closed_at=TEXT,
    state=TEXT,
    fulfillments=[{"type": TEXT}],
    line_items=[{"gross_sales_money": _MONEY_SCHEMA}],
    total_tax_money=_MONEY_SCHEMA,
    total_tip_money=_MONEY_SCHEMA,
    total_money=_MONEY_SCHEMA,
)
def header(order: Column) -> Column:
    """Parse the order header. The subtotal is the sum of the lines; the method comes from the first fulfillment."""
    return layout.build_order_header(
        location=order["location_id"],
        created=order["created_at"],
        closed=[order["closed_at"]],
        status=order["state"],
        fulfillment=F.get(order["fulfillments"], 0)["type"],
        subtotal=sum_cents(order["line_items"]["gross_sales_money"]["amount"]),
        tax=integer_or_zero(order["total_tax_money"]["amount"]),
        tip=integer_or_zero(order["total_tip_money"]["amount"]),
        total=integer_or_zero(order["total_money"]["amount"]),
        incomplete=present(order["closed_at"]).isNull(),
    )


def _parse_order_line(line: Column) -> Column:
    quantity = line["quantity"]
    return layout.build_order_line(
        line_id=line["uid"],
        item_id=line["catalog_object_id"],
        quantity=F.when(quantity.rlike(r"^ *[+-]?[0-9]+ *\z"), quantity),
        total=integer_or_zero(line["gross_sales_money"]["amount"]),
    )


@layout.field_parser(
    line_items=[
        {
            "uid": TEXT,
            "catalog_object_id": TEXT,
            "quantity": TEXT,
            "gross_sales_money": _MONEY_SCHEMA,
        }
    ]
)
def lines(order: Column) -> Column:
    """Parse order lines. Source quantities are strings, and unit prices are only available in the menu export."""
    return F.transform(order["line_items"], _parse_order_line)


def _parse_product_ref(line: Column) -> Column:
    return layout.build_product_ref(
        line["catalog_object_id"], name=F.lit(""), category=F.lit("")
    )


@layout.field_parser(line_items=[{"catalog_object_id": TEXT}])
def mentions(order: Column) -> Column:
    """Extract product references. Lines provide only a menu variation ID, with no name or category."""
    return F.transform(order["line_items"], _parse_product_ref)


@layout.field_parser()
def details(_: Column) -> Column:
    """Return all-null order metadata. Payment details are parsed from the payment document by ``tender``."""
    return layout.build_order_details()


@layout.field_parser(
    order_id=TEXT,
    source_type=TEXT,
    card_details={"entry_method": TEXT, "card": {"card_brand": TEXT}},
)
def tender(payment: Column) -> Column:
    """Extract the order ID, payment type and card details from a payment."""
    card_details = F.when(payment["source_type"] == "CARD", payment["card_details"])
    return make_struct(
        source_order_id=present(payment["order_id"]),
        payment_type=codes.payment_type(F.lit("square"), payment["source_type"]),
        card_brand=codes.card_brand(card_details["card"]["card_brand"]),
        entry_method=present(card_details["entry_method"]),
    )


@layout.field_parser(order_id=VARIANT, status=TEXT, total_money=_MONEY_SCHEMA)
def settlement(document: Column) -> Column:
    """Extract the total from an order or payment, plus the settled order ID for a completed payment."""
    return make_struct(
        settled_order_id=F.when(
            document["status"] == "COMPLETED", present(string(document["order_id"]))
        ),
        amount=null_to_zero(integer(document["total_money"]["amount"])),
    )


CHANNEL = layout.Channel(
    name="square",
    export_files=("locations.json", "orders.json", "payments.json"),
    entity_arrays=(
        layout.EntityArray("locations", "location", "id"),
        layout.EntityArray("orders", "order", "id"),
        layout.EntityArray("payments", "payment", "id"),
    ),
    location=layout.build_location_parser(
        "address_line_1",
        "locality",
        "administrative_district_level_1",
        "postal_code",
        "country",
    ),
    header=header,
    lines=lines,
    mentions=mentions,
    details=details,
)
