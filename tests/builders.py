"""Test data builders with sensible defaults, so that each test specifies only the relevant fields."""

import json
from datetime import UTC, datetime, timedelta
from itertools import count

MISSING = object()
_numbers = count(1)


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


NOON = utc_datetime("2025-01-02T12:00")


def hours_from_noon(offset: float) -> datetime:
    return NOON + timedelta(hours=offset)


def _with_overrides(defaults: dict, overrides: dict) -> dict:
    return {
        key: value
        for key, value in {**defaults, **overrides}.items()
        if value is not MISSING
    }


def _to_json_text(document) -> str:
    return (
        document
        if isinstance(document, str)
        else json.dumps(document, ensure_ascii=False)
    )


def money(amount) -> dict:
    return _with_overrides({"currency": "USD"}, {"amount": amount})


def location_document(source: str, location: str = "L1", **overrides) -> dict:
    id_field, *address_fields = {
        "doordash": "store_id street city state zip_code country",
        "square": "id address_line_1 locality administrative_district_level_1 postal_code country",
        "toast": "guid line1 city state zip country",
    }[source].split()
    address_values = ["1 Main St", "Springfield", "ZZ", "00001", "US"]
    defaults = {
        id_field: location,
        "name": "Downtown",
        "timezone": "America/Chicago",
        "address": dict(zip(address_fields, address_values)),
    }
    return _with_overrides(defaults, overrides)


def doordash_line(item_id="burger", **overrides) -> dict:
    return _with_overrides(
        {"name": "burger", "category": "Mains", "quantity": 2, "unit_price": 500},
        {"item_id": item_id, **overrides},
    )


def doordash_order(order: str = "D1", **overrides) -> dict:
    defaults = {
        "external_delivery_id": order,
        "store_id": "L1",
        "created_at": "2025-01-02T12:00:00Z",
        "order_status": "DELIVERED",
        "order_fulfillment_method": "MERCHANT_DELIVERY",
        "order_subtotal": 1000,
        "tax_amount": 80,
        "total_charged_to_consumer": 1080,
        "order_items": [doordash_line()],
    }
    return _with_overrides(defaults, overrides)


def square_line(uid="u1", **overrides) -> dict:
    return _with_overrides(
        {"catalog_object_id": "V1", "quantity": "2", "gross_sales_money": money(900)},
        {"uid": uid, **overrides},
    )


def square_order(order: str = "S1", **overrides) -> dict:
    defaults = {
        "id": order,
        "location_id": "L1",
        "created_at": "2025-01-02T12:00:00.000Z",
        "closed_at": "2025-01-02T12:30:00.000Z",
        "state": "COMPLETED",
        "fulfillments": [{"type": "PICKUP"}],
        "line_items": [square_line()],
        "total_tax_money": money(70),
        "total_money": money(970),
    }
    return _with_overrides(defaults, overrides)


def square_payment(payment_id: str = "P1", order_id="S1", **overrides) -> dict:
    defaults = {
        "id": payment_id,
        "status": "COMPLETED",
        "total_money": money(970),
        "source_type": "CARD",
        "card_details": {"entry_method": "KEYED", "card": {"card_brand": "visa"}},
    }
    return _with_overrides(defaults, {"order_id": order_id, **overrides})


def toast_selection(guid="s1", **overrides) -> dict:
    defaults = {
        "displayName": "Taco",
        "quantity": 2,
        "price": 700,
        "item": {"guid": "taco"},
        "itemGroup": {"name": "Mains"},
    }
    return _with_overrides(defaults, {"guid": guid, **overrides})


def toast_check(*selections: dict, **overrides) -> dict:
    defaults = {
        "amount": 700,
        "taxAmount": 50,
        "tipAmount": 100,
        "totalAmount": 850,
        "selections": list(selections),
    }
    return _with_overrides(defaults, overrides)


def toast_order(order: str = "T1", **overrides) -> dict:
    defaults = {
        "guid": order,
        "restaurantGuid": "L1",
        "openedDate": "2025-01-02T12:00:00.000Z",
        "closedDate": "2025-01-02T13:00:00.000Z",
        "diningOption": {"behavior": "DINE_IN"},
        "checks": [toast_check(toast_selection())],
    }
    return _with_overrides(defaults, overrides)


def raw(
    source: str,
    entity_type: str,
    document,
    landed: float = 0,
    entity: str | None = None,
) -> dict:
    """Build a raw row ingested ``landed`` hours after noon. The entity ID defaults to the document's first value."""
    return {
        "raw_id": next(_numbers),
        "source_name": source,
        "entity_type": entity_type,
        "source_entity_id": next(iter(document.values())) if entity is None else entity,
        "data": _to_json_text(document),
        "created_at": hours_from_noon(landed),
    }


def feed_file(source: str, body, arrived: float = 0, name: str = "export.json") -> dict:
    return {
        "file_id": next(_numbers),
        "source_name": source,
        "file_name": name,
        "arrived_at": hours_from_noon(arrived),
        "body": _to_json_text(body),
    }


def menu_category(category: str, name: str | None) -> dict:
    return {
        "object_no": next(_numbers),
        "type": "CATEGORY",
        "id": category,
        "category_data": {"name": name},
    }


def menu_item(
    name: str | None, *variations: tuple, category: str | None = "C1"
) -> dict:
    """Build a menu item from (id, name, price) variation tuples."""
    variation_records = [
        {
            "id": variation_id,
            "item_variation_data": {
                "name": variation_name,
                "price_money": money(price),
            },
        }
        for variation_id, variation_name, price in variations
    ]
    item_data = {
        "name": name,
        "category_id": category,
        "variations": variation_records or None,
    }
    return {
        "object_no": next(_numbers),
        "type": "ITEM",
        "id": f"item-{name}",
        "item_data": item_data,
    }


def catalog_entry(
    source: str, item_id: str, name: str | None, category: str | None = "Mains"
) -> dict:
    return {
        "item_id": item_id,
        "source_name": source,
        "name": name,
        "category": category,
    }


def account(account_id: str = "A1", name: str = "First Franchise") -> dict:
    return {
        "account_id": account_id,
        "email": "owner@example.com",
        "franchise_name": name,
        "created_at": NOON,
        "updated_at": NOON,
    }


def location(location_id: str, source: str = "toast", **overrides) -> dict:
    defaults = {
        "location_id": location_id,
        "account_id": "A1",
        "source_name": source,
        "source_location_id": "L1",
        "name": "Downtown",
        "address_line_1": "1 Old St",
        "city": "Springfield",
        "state": "ZZ",
        "postal_code": "00001",
        "country": "US",
        "timezone": "America/Chicago",
        "created_at": hours_from_noon(-100),
        "updated_at": hours_from_noon(-100),
    }
    return _with_overrides(defaults, overrides)


ONE_LOCATION_PER_SOURCE = [
    location(f"at-{source}", source) for source in ("doordash", "square", "toast")
]


def order(
    order_id: str, location_id: str = "at-toast", total: int = 1000, **overrides
) -> dict:
    defaults = {
        "order_id": order_id,
        "location_id": location_id,
        "source_name": "toast",
        "source_order_id": f"source-{order_id}",
        "created_at": NOON,
        "closed_at": hours_from_noon(0.5),
        "status": "completed",
        "fulfillment_method": "DINE_IN",
        "subtotal": total,
        "tax_amount": 0,
        "tip_amount": 0,
        "total_amount": total,
        "record_created_at": hours_from_noon(1),
        "record_updated_at": hours_from_noon(1),
    }
    return _with_overrides(defaults, overrides)


def line(
    order_id: str,
    item_name: str = "Taco",
    quantity: int = 1,
    price: int = 500,
    **overrides,
) -> dict:
    line_number = next(_numbers)
    defaults = {
        "order_item_id": f"line-{line_number}",
        "order_id": order_id,
        "source_name": "toast",
        "source_order_item_id": f"source-line-{line_number}",
        "item_name": item_name,
        "quantity": quantity,
        "unit_price": price,
        "total_price": quantity * price,
        "category": "Mains",
        "record_created_at": hours_from_noon(1),
        "record_updated_at": hours_from_noon(1),
    }
    return _with_overrides(defaults, overrides)


def conversation(
    conversation_id: str = "C1",
    account_id: str = "A1",
    title: str = "New Conversation",
    updated: float = 0,
) -> dict:
    return {
        "conversation_id": conversation_id,
        "account_id": account_id,
        "title": title,
        "created_at": NOON,
        "updated_at": hours_from_noon(updated),
    }


def message(
    message_id: str,
    content: str | None = "Hello",
    posted: float = 0,
    metadata=None,
    **overrides,
) -> dict:
    defaults = {
        "message_id": message_id,
        "conversation_id": "C1",
        "account_id": "A1",
        "role": "user",
        "content": content,
        "metadata": None if metadata is None else _to_json_text(metadata),
        "created_at": hours_from_noon(posted),
    }
    return _with_overrides(defaults, overrides)
