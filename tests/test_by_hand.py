"""Test reports against manually calculated rows, covering ties, boundaries and zeros. Chat messages are synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests import builders as b
from tests.support import to_multiset
from tillbook.entry_points import ENTRY_POINTS

TOWN = "Downtown"
MALL = "Elm Mall"
CAMPUS = "University"
JAN_1, JAN_2, JAN_3, JAN_4 = (date(2025, 1, day) for day in range(1, 5))
DOORDASH_DELIVERY_FIELDS = {"source_name": "doordash", "fulfillment_method": "DELIVERY"}
TABLES = {
    "accounts": [b.account()],
    "pos_locations": [
        b.location("town"),
        b.location("dash", "doordash", city="springfield"),
        b.location("mall", name=MALL, timezone=""),
        b.location("campus", name=CAMPUS, account_id="gone"),
    ],
    "pos_orders": [
        b.order(
            "a",
            "town",
            300,
            created_at=b.utc_datetime("2025-01-02T00:00"),
            metadata='{"payment_type": "CARD"}',
        ),
        b.order(
            "b",
            "dash",
            100,
            created_at=b.utc_datetime("2025-01-02T23:59:59"),
            metadata='{"commission": 25}',
            **DOORDASH_DELIVERY_FIELDS
        ),
        b.order(
            "c",
            "mall",
            200,
            fulfillment_method="PICKUP",
            metadata='{"payment_type": "CASH"}',
        ),
        b.order(
            "d",
            "mall",
            200,
            created_at=b.utc_datetime("2025-01-03T00:00"),
            tip_amount=20,
        ),
        b.order(
            "e",
            "lost",
            0,
            created_at=b.utc_datetime("2025-01-04T10:00"),
            **DOORDASH_DELIVERY_FIELDS
        ),
        b.order("f", "campus", 900, status="voided"),
    ],
    "pos_order_items": [
        b.line("a", "Taco", 2, 100),
        b.line("a", "Tea", 1, 100, category="Hot DRINKS"),
        b.line("b", "Taco", 1, 125, source_name="doordash"),
        b.line(
            "c",
            "Soup",
            3,
            66,
            order_item_id="rounded",
            total_price=200,
            category="Soups",
        ),
        b.line("d", "", 9, 0, order_item_id="odd", total_price=200, category="Unknown"),
        b.line("f", "Cake", 9, 100),
    ],
    "chat_conversations": [
        b.conversation("C1"),
        b.conversation("C2", title="Kept", updated=2),
    ],
    "chat_messages": [
        b.message("m2", " Second \n", 1),
        *[b.message("m1", " ", 1)] * 2,
        b.message("m3", "Reply", 2, role="ai"),
        b.message("foreign", "Hello", 9, account_id="A2"),
    ],
}


def dollars(*cents: int) -> tuple[Decimal, ...]:
    return tuple(Decimal(amount) / 100 for amount in cents)


EXPECTED = {
    "sales_by_location": [
        (TOWN, 2, 400, *dollars(400), 4),
        (MALL, 2, 400, *dollars(400), 12),
    ],
    "best_location": [(TOWN, 400, 2, None), (MALL, 400, 2, None)],
    "downtown_vs_airport": [("Downtown", 1, 2, 400, 400), ("Airport", 0, 0, 0, None)],
    "downtown_vs_university_daily": [(JAN_2, 400, 0, 400)],
    "takeout_orders_by_location": [(TOWN, 0, 0, 0), (MALL, 1, 200, 0.5)],
    "peak_hours_by_location": [
        (TOWN, 0, 300, 1),
        (MALL, 0, 200, 1),
        (MALL, 12, 200, 1),
    ],
    "local_day_sales": [
        (TOWN, JAN_1, 1, 300, 0, 18),
        (TOWN, JAN_2, 1, 100, 0, 17),
        (MALL, JAN_2, 1, 200, 1, 12),
        (MALL, JAN_3, 1, 200, 1, 0),
    ],
    "franchise_sales_rollup": [
        ("site", "A1", "ZZ", TOWN, "First Franchise", 2, 400, 1),
        ("site", "A1", "ZZ", MALL, "First Franchise", 2, 400, 2),
        ("state", "A1", "ZZ", "", "First Franchise", 4, 800, 2),
        ("account", "A1", "", "", "First Franchise", 4, 800, 2),
        ("total", "", "", "", None, 4, 800, 2),
    ],
    "sales_on_date": [(JAN_2, 3, 600, 0, 0, 600)],
    "hourly_sales_on_date": [(0, 1, 200), *((hour, 0, 0) for hour in range(1, 24))],
    "daily_revenue_first_week": [
        (JAN_2, 3, 600, 6),
        (JAN_3, 1, 200, 2),
        (JAN_4, 1, 0, 0),
        *((date(2025, 1, day), 0, 0, 0) for day in (1, 5, 6, 7)),
    ],
    "delivery_order_trend": [
        (JAN_2, 1, 100, 1),
        (JAN_3, 0, 0, 0.5),
        (JAN_4, 1, 0, 0.66666666667),
    ],
    "top_selling_items": [(1, "Soup", 3, 200), (2, "Taco", 3, 325), (3, "Tea", 1, 100)],
    "top_items_at_malls": [(MALL, 1, "Soup", 3, 200)],
    "beverage_sales_by_location": [(TOWN, 1, 100, 0.23529411765), (MALL, 0, 0, 0)],
    "category_revenue_ranking": [
        ("Mains", 3, 325, 1),
        ("Soups", 3, 200, 2),
        ("Unknown", 9, 200, 2),
        ("Hot DRINKS", 1, 100, 4),
    ],
    "cross_channel_price_gap": [("Taco", 1, 2, 125, 100, 1.25)],
    "channel_revenue_share": [("toast", 700, 7, 88), ("doordash", 100, 1, 13)],
    "average_order_value_by_channel": [
        ("toast", 3, 700, 233.33333333),
        ("doordash", 2, 100, 50),
    ],
    "delivery_vs_dine_in": [
        ("DELIVERY", 2, 100, 0, 0.16666666667),
        ("DINE_IN", 2, 500, 20, 0.83333333333),
    ],
    "payment_method_popularity": [
        ("CARD", 1, 300, 1),
        ("CASH", 1, 200, 1),
        ("", 3, 300, None),
    ],
    "delivery_fee_economics": [(TOWN, JAN_1, 1, 0, 0, 25, 0, 0.25)],
    "chart_grouped_bars": [(TOWN, 1, 0, 3), (MALL, 0, 0, 4)],
    "chart_multi_line": [("A1", JAN_2, 1, 2, 3, 0), ("A1", JAN_3, 0, 0, 2, 0)],
    "chart_revenue_cards": [
        (site, date(2024, 12, 30), 4, 0, None) for site in (TOWN, MALL)
    ],
    "chart_location_table": [
        (1, TOWN, 2, 0, 4, 0, 750),
        (2, MALL, 2, 0, *dollars(400, 20), 30),
        (3, CAMPUS, 1, 1, 0, 0, None),
    ],
    "conversation_list": [
        ("C1", "A1", "New Conversation", 3, b.hours_from_noon(2), 1),
        ("C2", "A1", "Kept", 0, b.hours_from_noon(2), 2),
    ],
    "conversation_context": [
        (
            "C1",
            ("m1", "m2", "m3"),
            ("user", "user", "ai"),
            (" ", " Second \n", "Reply"),
            0,
        )
    ],
    "conversation_titles": [("C1", "Second", True), ("C2", "Kept", False)],
    "conversation_transcripts": [
        ("m1", "C1", 1, "user", " ", b.hours_from_noon(1)),
        ("m2", "C1", 2, "user", " Second \n", b.hours_from_noon(1)),
        ("m3", "C1", 3, "ai", "Reply", b.hours_from_noon(2)),
    ],
    "item_price_identity": [
        ("rounded", "c", "toast", 2, "rounding"),
        ("odd", "d", "toast", 200, "mismatch"),
    ],
    "order_total_reconciliation": [
        ("b", "doordash", 1, -25, 0),
        ("d", "toast", 1, 0, -20),
    ],
    "referential_orphans": [
        ("pos_locations", "campus", "gone", None),
        ("pos_orders", "e", "lost", 0),
    ],
    "location_agreement": [
        (TOWN, 2, 2, 2, False, "city"),
        (MALL, 1, 1, 1, True, ""),
        (CAMPUS, 1, 1, 1, True, ""),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tables):
    return tables(**TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, data_dir, name):
    assert to_multiset(ENTRY_POINTS[name](spark, data_dir)) == Counter(EXPECTED[name])


def test_relative_period_includes_start_and_excludes_end(spark, data_dir):
    periods_df = ENTRY_POINTS["relative_period_sales"](
        spark, data_dir, as_of=b.utc_datetime("2025-01-03T00:00")
    )
    assert set(to_multiset(periods_df["period_name", "order_count", "revenue"])) == {
        ("today", 0, 0),
        ("yesterday", 3, 600),
        ("this_week", 3, 600),
        ("last_month", 0, 0),
    }
