"""Map channel-specific codes to their canonical values."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import case_when, null_to_empty, present
from tillbook.model import COMPLETED

# Source codes that differ from their canonical values. Toast has flags instead of a
# status, so its code is a comma-separated list of the flags that are set.
STATUS_CODES = {
    "doordash": {"DELIVERED": "completed", "PICKED_UP": "completed"},
    "square": {"CANCELED": "cancelled"},
    "toast": {"voided,deleted": "voided"},
}
FULFILLMENT_CODES = {
    "doordash": {"MERCHANT_DELIVERY": "DELIVERY"},
    "square": {"SHIPMENT": "DELIVERY"},
    "toast": {"TO_GO": "PICKUP", "TAKE_OUT": "PICKUP"},
}
PAYMENT_CODES = {
    "toast": {"CREDIT": "CARD"},
}


def _map_source_code(
    mappings: Mapping[str, Mapping[str, str]], source: Column, code: Column
) -> Column:
    return case_when(
        ((source == channel) & (code == source_code), canonical_code)
        for channel, mapping in mappings.items()
        for source_code, canonical_code in mapping.items()
    )


def status(source: Column, code: Column) -> Column:
    """Normalize the order status. Missing codes default to completed; unmapped codes are lowercased."""
    return F.coalesce(
        _map_source_code(STATUS_CODES, source, code),
        F.lower(present(code)),
        F.lit(COMPLETED),
    )


def fulfillment_method(source: Column, code: Column) -> Column:
    """Normalize the fulfillment method. Missing codes become ''; unmapped codes pass through."""
    return _map_source_code(FULFILLMENT_CODES, source, code).otherwise(
        null_to_empty(code)
    )


def payment_type(source: Column, code: Column) -> Column:
    """Normalize the payment type. Missing codes become null; unmapped codes pass through."""
    return _map_source_code(PAYMENT_CODES, source, code).otherwise(present(code))


def card_brand(brand: Column) -> Column:
    """Uppercase the card brand; return null if it is null or empty."""
    return F.upper(present(brand))
