"""Edge-case rows for every table.

All data is synthetic, including the chat messages, the SQL, and the deliberately corrupted text.
"""

import json

from tests import builders as b
from tests.builders import MISSING, utc_datetime, hours_from_noon, money

_INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "[]",
    '"text"',
    '{"id": "x"',
    '{"id": "x"} and more',
    '{"id": "x"}{}',
    "{'id': 'x'}",
]
_TIMES = [
    "2025-01-02T12:00:00+05:30",
    "2025-01-02T23:59:59.999-08:00",
    "2025-01-02T12:00Z",
    "2025-01-02T12:00:00",
    "2025-01-02",
    "2025-02-30T12:00:00Z",
    "1/2/2025 1:00 PM",
    "",
    None,
    MISSING,
]
_AMOUNTS = [0, -250, 3_000_000_000, "12", 12.5, 12.0, True, "", None, MISSING]
_QUANTITIES = [0, -2, 3, 2**31, 0.5, "2", "", None, MISSING]
_TEXT_QUANTITIES = [
    "3",
    " 2",
    "+4 ",
    "-1",
    "0",
    "2.0",
    "3x",
    "2147483648",
    "",
    None,
    MISSING,
]
_IDS = ["", None, MISSING]


def _doordash_orders() -> list[dict]:
    cases = [
        {},
        {
            "delivery_time": "",
            "pickup_time": "2025-01-02T12:10:00Z",
            "delivery_fee": 0,
            "is_catering": False,
        },
        {
            "delivery_time": "soon",
            "commission": "12",
            "service_fee": None,
            "merchant_payout": 700,
        },
        {"order_status": "CANCELED", "order_fulfillment_method": None},
        {"order_status": "", "order_fulfillment_method": "merchant_delivery"},
        {"store_id": "elsewhere"},
        {"order_items": None},
        {
            "order_items": [
                b.doordash_line(),
                b.doordash_line(quantity=1),
                b.doordash_line("new", category="🍔  ENTREES"),
            ],
        },
        {"order_items": [b.doordash_line("cola", name="Lg Coke", category=None), None]},
        *({"created_at": timestamp} for timestamp in _TIMES),
        *(
            {field: amount}
            for amount in _AMOUNTS
            for field in ("tax_amount", "dasher_tip")
        ),
        *(
            {
                "order_items": [
                    b.doordash_line(),
                    b.doordash_line("fries", quantity=quantity),
                ]
            }
            for quantity in _QUANTITIES
        ),
        *(
            {
                "order_items": [
                    b.doordash_line(item_id),
                    b.doordash_line(unit_price="1.50"),
                ]
            }
            for item_id in _IDS
        ),
    ]
    return [
        b.doordash_order(f"D{i}", **overrides) for i, overrides in enumerate(cases, 1)
    ]


def _square_orders() -> list[dict]:
    cases = [
        {},
        {
            "state": "CANCELED",
            "fulfillments": [{"type": "SHIPMENT"}, {"type": "PICKUP"}],
        },
        {"state": None, "fulfillments": []},
        {"state": "OPEN", "fulfillments": "none", "line_items": MISSING},
        {
            "line_items": [
                b.square_line(catalog_object_id="V-free", gross_sales_money=money(-7))
            ]
        },
        {
            "line_items": [
                b.square_line(
                    catalog_object_id="V-unlisted", gross_sales_money=MISSING
                ),
                b.square_line(),
            ]
        },
        *({"closed_at": timestamp} for timestamp in _TIMES),
        *(
            {
                "line_items": [
                    b.square_line(),
                    b.square_line("u2", gross_sales_money=money(amount)),
                ]
            }
            for amount in _AMOUNTS
        ),
        *(
            {
                "line_items": [
                    b.square_line(catalog_object_id="V-free", quantity=quantity)
                ]
            }
            for quantity in _TEXT_QUANTITIES
        ),
        *({"line_items": [b.square_line(uid)]} for uid in _IDS),
    ]
    return [
        b.square_order(f"S{i}", **overrides) for i, overrides in enumerate(cases, 1)
    ]


def _toast_orders() -> list[dict]:
    skipped_selection = b.toast_selection(None, item={"guid": ""}, quantity="many")
    payments = {"payments": [{"type": "CREDIT", "cardType": "amex"}, {"type": "CASH"}]}
    cases = [
        {},
        {"voided": True, "deleted": True, "diningOption": {"behavior": "TO_GO"}},
        {"voided": "true", "deleted": True, "diningOption": None},
        {
            "closedDate": "",
            "paidDate": "2025-01-02T14:00:00Z",
            "businessDate": "2025-01-02",
        },
        {"closedDate": None, "checks": None},
        {
            "checks": [
                b.toast_check(skipped_selection, b.toast_selection(), **payments),
                None,
                b.toast_check(b.toast_selection("s2", price=-7)),
            ],
        },
        {
            "checks": [
                b.toast_check(selections=None, payments=[]),
                b.toast_check(b.toast_selection(item=None), **payments),
            ]
        },
        {
            "checks": [
                b.toast_check(
                    b.toast_selection(
                        displayName="", item={"guid": "wrap", "name": "chiken\twrap"}
                    )
                )
            ]
        },
        *({"openedDate": timestamp} for timestamp in _TIMES),
        *(
            {"checks": [b.toast_check(), b.toast_check(tipAmount=amount)]}
            for amount in _AMOUNTS
        ),
        *(
            {"checks": [b.toast_check(b.toast_selection(quantity=quantity))]}
            for quantity in _QUANTITIES
        ),
        *({"checks": [b.toast_check(b.toast_selection(guid))]} for guid in _IDS),
    ]
    return [b.toast_order(f"T{i}", **overrides) for i, overrides in enumerate(cases, 1)]


_ORDERS = {
    "doordash": _doordash_orders(),
    "square": _square_orders(),
    "toast": _toast_orders(),
}
_LOCATIONS = {
    source: [
        b.location_document(source),
        b.location_document(source, "L2", name="", timezone=None),
        b.location_document(source, "L3", name=None),
        b.location_document(source, "L4", address="unknown"),
        b.location_document(source, "elsewhere", name="Lakeside Mall "),
    ]
    for source in _ORDERS
}
_PAYMENTS = [
    b.square_payment("P1", "S1", total_money=money(500)),
    b.square_payment("P2", "S1", total_money=money(470), source_type="CASH"),
    b.square_payment("P3", "S2", status="FAILED", card_details=None),
    b.square_payment("P4", "S3", total_money=money(9.7), source_type="WALLET"),
    b.square_payment("P5", "S5", total_money=money(2000)),
    b.square_payment("P6", "never-sent"),
    b.square_payment("P7", ""),
    b.square_payment("P8", None),
]

_RAW = [
    *(
        b.raw(source, "location", document)
        for source, documents in _LOCATIONS.items()
        for document in documents
    ),
    *(
        b.raw(source, "order", document)
        for source, documents in _ORDERS.items()
        for document in documents
    ),
    *(b.raw("square", "payment", payment) for payment in _PAYMENTS),
    *(
        b.raw("square", "payment", _PAYMENTS[4], offset_hours)
        for offset_hours in (-24.001, -24, 24, 24.001, 30)
    ),
    *(
        b.raw("square", "order", _ORDERS["square"][4], offset_hours)
        for offset_hours in (0, 6, 100)
    ),
    *(
        b.raw("toast", entity_type, text, entity=f"broken-{i}")
        for i, text in enumerate(_INVALID_JSON_OBJECTS)
        for entity_type in ("order", "location")
    ),
    b.raw("doordash", "order", b.doordash_order("resent", order_subtotal=1), landed=5),
    b.raw("doordash", "order", b.doordash_order("resent", order_subtotal=2), landed=5),
    b.raw("doordash", "order", b.doordash_order("resent", order_subtotal=3), landed=4),
    b.raw("toast", "order", b.toast_order("spoiled")),
    b.raw("toast", "order", '{"guid": "spoiled", "chec', landed=1, entity="spoiled"),
    b.raw("Square", "order", b.square_order()),
    b.raw("", "", {}, entity=""),
    b.raw("kiosk", "location", {"id": "K1"}),
    b.raw(
        "toast",
        "catalog_item",
        '{"id": 1, "id": "again", "Id": [], "nested": {"a": 1, "a": 2}}',
        entity="twice",
    ),
]

_FILES = [
    b.feed_file(
        "doordash",
        {
            "stores": _LOCATIONS["doordash"],
            "orders": _ORDERS["doordash"],
            "payments": [{"id": "x"}],
        },
    ),
    b.feed_file(
        "square", {"locations": _LOCATIONS["square"]}, name="square/locations.json"
    ),
    b.feed_file(
        "square",
        json.dumps({"orders": _ORDERS["square"], "cursor": None}, indent=2),
        name="square/orders.json",
    ),
    b.feed_file("square", {"payments": _PAYMENTS}, name="square/payments.json"),
    b.feed_file(
        "square", {"payments": _PAYMENTS[:1]}, arrived=48, name="../odd name?.json"
    ),
    b.feed_file(
        "toast", {"locations": _LOCATIONS["toast"], "orders": _ORDERS["toast"]}
    ),
    b.feed_file(
        "toast",
        {
            "orders": [
                None,
                {"guid": ""},
                {},
                "T1",
                b.toast_order(note="first"),
                b.toast_order(note="é\n"),
            ]
        },
    ),
    b.feed_file(
        "toast",
        {
            "orders": [
                b.toast_order(
                    "T2", checks=[b.toast_check(b.toast_selection(displayName="tAco"))]
                )
            ]
        },
        -9,
    ),
    b.feed_file(
        "toast",
        {
            "locations": {"guid": "not a list"},
            "orders": [b.toast_order("after a wrong shape")],
        },
    ),
    b.feed_file("toast", {}, name=""),
    b.feed_file("Toast", {"orders": [b.toast_order("wrong case")]}),
    b.feed_file("toast_eu", {"orders": [b.toast_order("other source")]}),
    b.feed_file(
        "doordash",
        json.dumps({"orders": [b.doordash_order("cut off"), b.doordash_order()]})[:-30],
    ),
    *(b.feed_file("square", text) for text in _INVALID_JSON_OBJECTS),
]

_MENU = [
    b.menu_category("C1", "Old name"),
    b.menu_item(
        "Griled Chiken Sandwhich", ("V1", "Regular", 400), ("V-unsold", "Large", 600)
    ),
    b.menu_category("C1", "🍔 Appitizers"),
    b.menu_category("C2", None),
    b.menu_category("C3", "🥤 "),
    b.menu_item(
        "dbl  burger & fries",
        ("V1", "Large", 1),
        ("V1", "Double", 450),
        (None, "Regular", 1),
    ),
    b.menu_item("fries - sm", ("V-free", "Large", 0), category="C2"),
    b.menu_item(None, ("V-nameless", "6 piece", None), category=None),
    b.menu_item("\tLarge cherry Coke ", category="C-unknown"),
    b.menu_item("BBQ wings 12PCS of THE éclair", ("V-wings", None, 900), category="C3"),
    b.menu_item(" "),
]

_CATALOG = [
    *(
        b.catalog_entry(source, "_comment", "Burger", None)
        for source in ("doordash", "square", "toast")
    ),
    b.catalog_entry("doordash", "burger", "Burger"),
    b.catalog_entry("doordash", "fries", None, ""),
    b.catalog_entry("doordash", "cola", "", "Unknown"),
    b.catalog_entry("doordash", "retired", "Crème Brûlée 🍰", "Sweets"),
    b.catalog_entry("doordash", 'quote"and\\slash', " burgers ", None),
    b.catalog_entry("square", "V1", "BURGRE", "appetizers"),
    b.catalog_entry("square", "V-unsold", "creme brulée 🍰", "Sweets"),
    b.catalog_entry("square", "V-unlisted", "a"),
    b.catalog_entry("toast", "taco", "Taco"),
    b.catalog_entry("toast", "burger", "hamburgers"),
    b.catalog_entry("toast", "", "mburgers"),
    b.catalog_entry("kiosk", "k1", "b"),
]

_UUID = "0F0f0f0f-0000-4000-8000-00000000000a"
_STORED_LOCATIONS = [
    *b.ONE_LOCATION_PER_SOURCE,
    b.location(
        "at-toast-again", updated_at=hours_from_noon(-50), state="zz", timezone=""
    ),
    b.location(
        _UUID,
        source_location_id="L9",
        name="downtown AIRPORT university",
        account_id="gone",
        timezone="+02:00",
    ),
    b.location(
        "mall",
        source_location_id="L8",
        name="Smallville Mall",
        postal_code=" ",
        timezone="America/New_York",
    ),
    b.location(
        "idle", source_location_id="L7", name="", city="", timezone="Store Time"
    ),
]
_FEES = '{"delivery_fee": 200, "service_fee": "1.50", "commission": 150, "merchant_payout": null}'
_STORED_ORDERS = [
    b.order(
        "o1",
        source_order_id="T1",
        metadata='{"payment_type": "CARD", "server_name": "Sam", "old": null}',
    ),
    b.order("o1-copy", source_order_id="T1", record_created_at=hours_from_noon(9)),
    b.order(
        "o1-tied", source_order_id="T1", record_created_at=hours_from_noon(9), total=-5
    ),
    b.order(
        "o2",
        "at-doordash",
        900,
        source_name="doordash",
        source_order_id="D8",
        fulfillment_method="DELIVERY",
        metadata=_FEES,
    ),
    b.order(
        "o3",
        "at-doordash",
        0,
        source_name="doordash",
        source_order_id="D3",
        metadata='{"commission": 1.5',
    ),
    b.order(
        "o4",
        "at-square",
        -300,
        source_name="square",
        source_order_id="S1",
        fulfillment_method="PICKUP",
        metadata="[]",
    ),
    b.order(
        "o5",
        _UUID,
        2595,
        closed_at=None,
        fulfillment_method="",
        metadata='{"Payment_Type": "CASH"}',
    ),
    b.order(
        "o6",
        "nowhere",
        created_at=utc_datetime("2025-01-03T00:00"),
        source_name="kiosk",
        metadata='{"payment_type": "CASH"}',
    ),
    b.order(
        "o7",
        "mall",
        700,
        created_at=utc_datetime("2024-11-03T05:30"),
        fulfillment_method="DELIVERY",
    ),
    b.order(
        "o8",
        "mall",
        300,
        created_at=utc_datetime("2024-11-03T06:30"),
        fulfillment_method="delivery",
    ),
    b.order(
        "o9",
        "mall",
        1,
        created_at=utc_datetime("2025-01-10T18:00"),
        closed_at=utc_datetime("2025-01-10T17:00"),
    ),
    b.order(
        "o10",
        "mall",
        2,
        created_at=utc_datetime("2024-12-31T23:59:59.999999"),
        metadata='{"payment_type": ""}',
    ),
    b.order("o11", status="Completed", source_order_id="spoiled"),
    b.order("o12", status="open", metadata='{"commission": 12.0, "": 1, "Old": true}'),
    *(
        b.order(f"lost-{status}", "mall", status=status, created_at=hours_from_noon(3))
        for status in ("cancelled", "voided", "deleted")
    ),
]
_STORED_LINES = [
    *(
        b.line(f"o{i}", name)
        for i in range(1, 8)
        for name in ("Taco", "Éclair", "Zebra Cake")
    ),
    b.line("o1-tied", source_order_item_id="s1"),
    b.line("o1-tied", source_order_item_id="s1"),
    b.line("o1-copy", source_order_item_id="s1"),
    b.line(
        "o2",
        source_name="doordash",
        source_order_item_id="D8_burger",
        quantity=3,
        total_price=1501,
    ),
    b.line("o7", "Latte", 3, total_price=1502, category="COFFEE & drinks"),
    b.line("o7", "", 0, category="Unknown"),
    b.line("o8", "Refund", 2, -500, category=""),
    b.line("no such order", " ", source_name="kiosk"),
    b.line("lost-voided"),
]

_CHART_POINTS = [
    {"site": "Downtown", "dollars": 1.5},
    {"site": "Mall", "dollars": None},
]
_METADATA = [
    {"sql": "\n select name from\t`Locations`"},
    {"sql": ""},
    {"sql": 5, "chart": "bar"},
    {"sql": "WITHOUT a point"},
    {"sql": "SELECT updated_at, 'drop' FROM orders; delete"},
    {"sql": "SELECT 1 FROM orders_backup"},
    {"sql": "SELECT a.email FROM accounts a JOIN locations l USING (account_id)"},
    {"sql": "SELECT 1 / (total_amount - 900) FROM orders"},
    {
        "sql": "SELECT METADATA ->> 'commission', o.metadata->>'commission', metadata->>'Old' FROM orders o"
    },
    {
        "chart": {
            "type": "bar",
            "title": "",
            "data": _CHART_POINTS,
            "xAxis": "site",
            "yAxis": "dollars",
        }
    },
    {
        "chart": {
            "type": "line-multi",
            "title": "T",
            "data": _CHART_POINTS,
            "series": ["dollars", "Site"],
        }
    },
    {
        "chart": {
            "type": "pie",
            "title": "T",
            "data": [],
            "nameKey": "absent",
            "valueKey": None,
        }
    },
    {"chart": {"type": "card", "title": 7, "data": _CHART_POINTS}},
    {"chart": {"type": "table", "title": "T", "data": [{}, 1]}},
    {"chart": {"type": "table", "title": "T", "data": {}}},
    {"chart": {"type": ["bar"]}},
    {"chart": {}},
    '{"sql": "SELECT 1 FROM orders", "chart": {',
]
_MESSAGES = [
    b.message("m0", " \t ", posted=-1),
    *[
        b.message(
            "m1",
            "  Show me total sales by location, 🍔 and all, with a long tail  of words\n",
        )
    ]
    * 2,
    b.message("m2", "same again, but only card payments"),
    *(
        b.message(f"r{i:02}", "Here you go.", i / 2, metadata, role="ai")
        for i, metadata in enumerate(_METADATA)
    ),
    b.message("r00", "Here you go.", 0, _METADATA[0], role="ai"),
    b.message("x1", account_id=None, metadata=_METADATA[8], posted=99),
    b.message("x2", account_id="", role=None),
    b.message("x3", conversation_id=None),
    b.message("x4", ""),
    b.message("x5", None),
    b.message("x6", role="AI", posted=99),
    b.message("x7", account_id="A2", role="ai", posted=99),
    b.message("x8", conversation_id="unknown"),
    b.message("y1", "Only the assistant spoke.", conversation_id="C2", role="ai"),
    b.message("y2", "thanks!", conversation_id="C3", account_id="A2"),
]

TABLES = {
    "feed_files": _FILES,
    "raw_data": _RAW,
    "square_catalog": _MENU,
    "item_catalog": _CATALOG,
    "accounts": [b.account(), b.account("A2", "No sites")],
    "pos_locations": _STORED_LOCATIONS,
    "pos_orders": _STORED_ORDERS,
    "pos_order_items": _STORED_LINES,
    "chat_conversations": [
        b.conversation(),
        b.conversation("C2", title="", updated=50),
        b.conversation("C3", "A2", "Tips"),
        b.conversation("C4", updated=50),
    ],
    "chat_messages": _MESSAGES,
}
