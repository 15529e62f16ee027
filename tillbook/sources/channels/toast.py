"""Toast channel: a single export file in which each order has checks, each with selections and payments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import codes
from tillbook.functions.basics import present
from tillbook.functions.json_values import (
    AMOUNT,
    BOOLEAN,
    INTEGER,
    TEXT,
    integer_or_zero,
)
from tillbook.functions.money import sum_cents
from tillbook.sources.channels import layout


@layout.field_parser(
    restaurantGuid=TEXT,
    openedDate=TEXT,
    closedDate=TEXT,
    paidDate=TEXT,
    voided=BOOLEAN,
    deleted=BOOLEAN,
    diningOption={"behavior": TEXT},
    checks=[
        {
            "amount": AMOUNT,
            "taxAmount": AMOUNT,
            "tipAmount": AMOUNT,
            "totalAmount": AMOUNT,
        }
    ],
)
def header(order: Column) -> Column:
    """Parse the order header. Amounts are summed across checks, and the status lists the flags that are set."""
    checks = order["checks"]
    return layout.build_order_header(
        location=order["restaurantGuid"],
        created=order["openedDate"],
        closed=[order["closedDate"], order["paidDate"]],
        status=F.concat_ws(
            ",", *(F.when(order[flag], flag) for flag in ("voided", "deleted"))
        ),
        fulfillment=order["diningOption"]["behavior"],
        subtotal=sum_cents(checks["amount"]),
        tax=sum_cents(checks["taxAmount"]),
        tip=sum_cents(checks["tipAmount"]),
        total=sum_cents(checks["totalAmount"]),
        incomplete=F.lit(False),
    )


def _flatten_selections(order: Column) -> Column:
    return F.flatten(
        F.filter(
            order["checks"]["selections"], lambda selections: selections.isNotNull()
        )
    )


def _parse_order_line(selection: Column) -> Column:
    return layout.build_order_line(
        line_id=selection["guid"],
        item_id=selection["item"]["guid"],
        quantity=integer_or_zero(selection["quantity"]),
        total=integer_or_zero(selection["price"]),
    )


@layout.field_parser(
    checks=[
        {
            "selections": [
                {
                    "guid": TEXT,
                    "quantity": INTEGER,
                    "price": INTEGER,
                    "item": {"guid": TEXT},
                }
            ]
        }
    ]
)
def lines(order: Column) -> Column:
    """Parse selections into order lines, dropping those without a menu item ID."""
    return F.filter(
        F.transform(_flatten_selections(order), _parse_order_line),
        lambda line: line["item_id"].isNotNull(),
    )


@layout.field_parser(
    checks=[
        {
            "selections": [
                {
                    "displayName": TEXT,
                    "item": {"guid": TEXT, "name": TEXT},
                    "itemGroup": {"name": TEXT},
                }
            ]
        }
    ]
)
def mentions(order: Column) -> Column:
    """Extract a product reference per selection, using its display name and falling back to the item name."""

    def to_product_ref(selection: Column) -> Column:
        name = F.ifnull(present(selection["displayName"]), selection["item"]["name"])
        return layout.build_product_ref(
            selection["item"]["guid"], name, selection["itemGroup"]["name"]
        )

    return F.transform(_flatten_selections(order), to_product_ref)


@layout.field_parser(
    paidDate=TEXT,
    businessDate=TEXT,
    checks=[{"payments": [{"type": TEXT, "cardType": TEXT}]}],
)
def details(order: Column) -> Column:
    """Parse the order details, taking the payment fields from the first payment of the first check."""
    payment = F.get(F.get(order["checks"], 0)["payments"], 0)
    return layout.build_order_details(
        paid_date=present(order["paidDate"]),
        business_date=present(order["businessDate"]),
        payment_type=codes.payment_type(F.lit("toast"), payment["type"]),
        card_brand=codes.card_brand(payment["cardType"]),
    )


CHANNEL = layout.Channel(
    name="toast",
    export_files=("toast_pos_export.json",),
    entity_arrays=(
        layout.EntityArray("locations", "location", "guid"),
        layout.EntityArray("orders", "order", "guid"),
    ),
    location=layout.build_location_parser("line1", "city", "state", "zip", "country"),
    header=header,
    lines=lines,
    mentions=mentions,
    details=details,
)
