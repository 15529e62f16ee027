"""Table schemas and allowed categorical values for the sales data model.

Monetary amounts are always integer cents and timestamps are always in UTC.
"""

from collections.abc import Mapping

SOURCES = ("doordash", "square", "toast")
ENTITY_TYPES = ("location", "order", "payment")
COMPLETED = "completed"
LOST_STATUSES = ("cancelled", "voided", "deleted")
STATUSES = (COMPLETED, *LOST_STATUSES)
FULFILLMENT_METHODS = ("DELIVERY", "PICKUP", "DINE_IN")
UNKNOWN_CATEGORY = "Unknown"
CATALOG_COMMENT_KEY = "_comment"

ENTITY_KEY = ["source_name", "entity_type", "source_entity_id"]
LOCATION_KEY = ["source_name", "source_location_id"]
ORDER_KEY = ["source_name", "source_order_id"]
ITEM_KEY = ["source_name", "item_id"]

_PRICE_DDL = "price_money:struct<amount:bigint,currency:string>"
_VARIATION_DDL = f"type:string,id:string,item_variation_data:struct<item_id:string,name:string,{_PRICE_DDL}>"

_MESSAGE_SCHEMA = {
    "message_id": "string",
    "conversation_id": "string",
    "account_id": "string",
    "role": "string",
    "content": "string",
    "metadata": "string",
    "created_at": "timestamp",
}

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "feed_files": {
        "file_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "arrived_at": "timestamp",
        "body": "string",
    },
    "raw_data": {
        "raw_id": "bigint",
        "source_name": "string",
        "entity_type": "string",
        "source_entity_id": "string",
        "data": "string",
        "created_at": "timestamp",
        "file_id": "bigint",
        "element_no": "int",
    },
    "square_catalog": {
        "object_no": "bigint",
        "type": "string",
        "id": "string",
        "category_data": "struct<name:string>",
        "item_data": f"struct<name:string,category_id:string,variations:array<struct<{_VARIATION_DDL}>>>",
    },
    "item_catalog": {
        "item_id": "string",
        "source_name": "string",
        "name": "string",
        "category": "string",
    },
    "accounts": {
        "account_id": "string",
        "email": "string",
        "franchise_name": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "pos_locations": {
        "location_id": "string",
        "account_id": "string",
        "source_name": "string",
        "source_location_id": "string",
        "name": "string",
        "address_line_1": "string",
        "city": "string",
        "state": "string",
        "postal_code": "string",
        "country": "string",
        "timezone": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "pos_orders": {
        "order_id": "string",
        "location_id": "string",
        "source_name": "string",
        "source_order_id": "string",
        "created_at": "timestamp",
        "closed_at": "timestamp",
        "status": "string",
        "fulfillment_method": "string",
        "subtotal": "bigint",
        "tax_amount": "bigint",
        "tip_amount": "bigint",
        "total_amount": "bigint",
        "metadata": "string",
        "record_created_at": "timestamp",
        "record_updated_at": "timestamp",
    },
    "pos_order_items": {
        "order_item_id": "string",
        "order_id": "string",
        "source_name": "string",
        "source_order_item_id": "string",
        "item_name": "string",
        "quantity": "int",
        "unit_price": "bigint",
        "total_price": "bigint",
        "category": "string",
        "record_created_at": "timestamp",
        "record_updated_at": "timestamp",
    },
    "chat_conversations": {
        "conversation_id": "string",
        "account_id": "string",
        "title": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "chat_messages": _MESSAGE_SCHEMA,
    "owner_questions": {
        "question_id": "bigint",
        "conversation_no": "bigint",
        "account_id": "string",
        "asked_at": "timestamp",
        "question": "string",
    },
    "accepted_messages": _MESSAGE_SCHEMA,
    "refused_messages": {**_MESSAGE_SCHEMA, "outcome": "string"},
    "unreadable_files": {
        "file_id": "bigint",
        "source_name": "string",
        "file_name": "string",
        "arrived_at": "timestamp",
        "reason": "string",
        "body": "string",
    },
    "quarantine": {
        "raw_id": "bigint",
        "source_name": "string",
        "source_entity_id": "string",
        "step": "string",
        "reason": "string",
        "data": "string",
    },
}

# Storage layout, chosen so that filters on entity type or date benefit from partition pruning and data skipping.
PARTITION_COLUMNS = {"raw_data": ["source_name", "entity_type"]}
TIME_COLUMNS = {"pos_orders": "created_at"}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
