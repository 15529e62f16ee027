"""Types for defining a sales channel, and builders for the canonical schemas its data is mapped to."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import null_to_empty, present, make_struct
from tillbook.functions.json_values import TEXT, Shape

ADDRESS_COLUMNS = ["address_line_1", "city", "state", "postal_code", "country"]
DETAIL_TYPES = {
    "delivery_fee": "bigint",
    "service_fee": "bigint",
    "commission": "bigint",
    "merchant_payout": "bigint",
    "pickup_time": "string",
    "delivery_time": "string",
    "contains_alcohol": "boolean",
    "is_catering": "boolean",
    "payment_type": "string",
    "card_brand": "string",
    "entry_method": "string",
    "paid_date": "string",
    "business_date": "string",
}


class EntityArray(NamedTuple):
    """A top-level array in an export file that contains entities of a single type."""

    key: str
    entity_type: str
    id_field: str


@cache
def _apply_converter(convert: Callable[[Column], Column], document: str) -> Column:
    return convert(F.col(document))


class FieldParser(NamedTuple):
    """The source schema for one part of a channel's document, and its converter to the canonical schema."""

    shape: dict[str, Shape]
    convert: Callable[[Column], Column]

    def of(self, document: str) -> Column:
        """Convert the parsed column named by ``document``, which must contain all fields in ``shape``."""
        return _apply_converter(self.convert, document)


def field_parser(
    **schema: Shape,
) -> Callable[[Callable[[Column], Column]], FieldParser]:
    """Return a decorator that wraps a converter in a ``FieldParser`` with the given source schema."""
    return lambda convert: FieldParser(schema, convert)


@dataclass(frozen=True, eq=False)
class Channel:
    """A channel's export files and the parsers for each part of its documents.

    ``mentions`` extracts an order's raw product references, whether or not the order or its
    ``lines`` are valid. ``details`` extracts the metadata stored in the order document itself.
    """

    name: str
    export_files: tuple[str, ...]
    entity_arrays: tuple[EntityArray, ...]
    location: FieldParser
    header: FieldParser
    lines: FieldParser
    mentions: FieldParser
    details: FieldParser


def build_location_parser(*address_fields: str) -> FieldParser:
    """Build a location parser that maps ``address_fields`` to ``ADDRESS_COLUMNS`` by position."""

    def convert(location: Column) -> Column:
        address = {
            target: location["address"][source]
            for target, source in zip(ADDRESS_COLUMNS, address_fields)
        }
        return make_struct(
            name=location["name"],
            **address,
            timezone=null_to_empty(location["timezone"]),
        )

    return FieldParser(
        {
            "name": TEXT,
            "timezone": TEXT,
            "address": dict.fromkeys(address_fields, TEXT),
        },
        convert,
    )


def build_order_header(
    *,
    location: Column,
    created: Column,
    closed: list[Column],
    status: Column,
    fulfillment: Column,
    subtotal: Column,
    tax: Column,
    tip: Column,
    total: Column,
    incomplete: Column,
) -> Column:
    """Build an unvalidated order header struct.

    Timestamps remain strings, and ``closed`` lists candidate close times in priority order. Invalid
    amounts are null. ``incomplete`` flags a missing field that only this channel requires.
    """
    return make_struct(
        source_location_id=present(location),
        created_text=present(created),
        closed_text=F.coalesce(*map(present, closed)),
        status_code=null_to_empty(status),
        fulfillment_code=null_to_empty(fulfillment),
        subtotal=subtotal,
        tax_amount=tax,
        tip_amount=tip,
        total_amount=total,
        incomplete=incomplete,
    )


def build_order_line(
    *,
    line_id: Column,
    item_id: Column,
    quantity: Column,
    total: Column,
    unit: Column | None = None,
) -> Column:
    """Build an order line struct. Quantity and total are null if invalid; ``unit`` is the line's unit price, if any."""
    return make_struct(
        source_order_item_id=present(line_id),
        item_id=present(item_id),
        quantity=quantity.try_cast("int"),
        stated_price=F.lit(unit).cast("bigint"),
        total_price=total,
    )


def build_order_details(**fields: Column) -> Column:
    """Build an order metadata struct, with typed nulls for fields the channel doesn't provide."""
    return make_struct(
        **{
            name: F.expr(f"CAST(NULL AS {dtype})")
            for name, dtype in DETAIL_TYPES.items()
        }
        | fields
    )


def build_product_ref(item_id: Column, name: Column, category: Column) -> Column:
    """Build a product reference struct with the item ID, raw name and raw category from an order."""
    return make_struct(
        item_id=present(item_id),
        raw_name=null_to_empty(name),
        raw_category=null_to_empty(category),
    )
