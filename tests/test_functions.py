"""Test the column functions. The misspelled names are synthetic."""

import re
import uuid

from pyspark.sql import functions as F

from tests.builders import utc_datetime
from tests.support import index_by_key
from tillbook.functions import clock, codes, menu_text, money
from tillbook.functions.basics import stable_uuid


def evaluate(spark, column_fn, inputs, *dtypes):
    """Apply a column function to each input (a scalar or tuple) and return the results keyed by input."""
    inputs = list(inputs)
    rows = [
        (row_id, *(args if len(dtypes) > 1 else [args]))
        for row_id, args in enumerate(inputs)
    ]
    df = spark.createDataFrame(
        rows,
        ", ".join(["number int", *(f"c{i} {dtype}" for i, dtype in enumerate(dtypes))]),
    )
    results = index_by_key(
        df.withColumn("value", column_fn(*map(F.col, df.columns[1:]))),
        "number",
        "value",
    )
    return {args: results[row_id] for row_id, args in enumerate(inputs)}


def test_cleans_item_names(spark):
    cases = {
        None: "",
        " \t": "",
        "Griled Chiken Sandwhich": "Grilled Chicken Sandwich",
        "griled Chikens": "Griled Chikens",
        "expresso - DBL SHOT": "Espresso Double Shot",
        "mac&cheese": "Mac and Cheese",
        "wings 12PCS": "Wings 12pc",
        "BBQ ribs 12PC": "BBQ Ribs 12PC",
        "the catch Of the day": "The Catch of the Day",
        "crème BRûlée": "Crème Brûlée",
        "écoffe sm": "Écoffe Small",
        "Fries - Large": "French Fries Large",
        "Friesian Cheese": "Friesian Cheese",
        "Lg Coke": "Coca Cola Large",
        "Coca Cola or Coke": "Coca Cola Or Coke",
        "hashbrowns": "Hash Browns",
    }
    assert evaluate(spark, menu_text.clean_item_name, cases, "string") == cases


def test_cleans_categories(spark):
    cases = {
        None: "Unknown",
        "": "Unknown",
        " 🍔 ": "",
        "🍟 Sides  &\tSnacks": "Sides & Snacks",
        "🌮 ENTREES": "Entrees",
        "Appitizers": "Appetizers",
        "appitizers": "appitizers",
        "☕ Coffee": "☕ Coffee",
    }
    assert evaluate(spark, menu_text.clean_category, cases, "string") == cases


def test_derives_variation_suffixes(spark):
    cases = {
        ("Double", "Classic Burger"): " Double",
        ("Double", "Latte"): "",
        ("box of 12 pieces", "Wings"): " 12pc",
        ("6 Piece", "Wings"): "",
        ("Large", "French Fries"): " Large",
        ("Large", "Cola"): "",
        (None, "Burger"): "",
    }
    assert (
        evaluate(spark, menu_text.variation_suffix, cases, "string", "string") == cases
    )


def test_normalizes_statuses(spark):
    cases = {
        ("doordash", "PICKED_UP"): "completed",
        ("doordash", "CANCELLED"): "cancelled",
        ("doordash", "CANCELED"): "canceled",
        ("square", "CANCELED"): "cancelled",
        ("square", "DELIVERED"): "delivered",
        ("square", None): "completed",
        ("toast", "voided,deleted"): "voided",
        ("toast", ""): "completed",
    }
    assert evaluate(spark, codes.status, cases, "string", "string") == cases


def test_normalizes_fulfillment_methods(spark):
    cases = {
        ("doordash", "MERCHANT_DELIVERY"): "DELIVERY",
        ("square", "SHIPMENT"): "DELIVERY",
        ("square", "TO_GO"): "TO_GO",
        ("toast", "TO_GO"): "PICKUP",
        ("toast", "TAKE_OUT"): "PICKUP",
        ("toast", None): "",
    }
    assert evaluate(spark, codes.fulfillment_method, cases, "string", "string") == cases


def test_unit_price_uses_floor_division(spark):
    line_items = [
        (total, quantity)
        for total in (-7, -6, 0, 7, 2**62 + 1)
        for quantity in (-1, 0, 1, 2, 3)
    ]
    expected = {
        (total, quantity): total // quantity if quantity > 0 else 0
        for total, quantity in line_items
    }
    assert evaluate(spark, money.unit_price, line_items, "bigint", "int") == expected


def test_percentages_round_half_away_from_zero(spark):
    cases = {
        (1, 8): 13,
        (-1, 8): -13,
        (1, -8): -13,
        (1, 3): 33,
        (5, 0): 0,
        (2**62, 2**62): 100,
    }
    assert evaluate(spark, money.whole_percent, cases, "bigint", "bigint") == cases


def test_timestamp_parsing_requires_valid_datetime_and_timezone(spark):
    cases = {
        "2025-01-02T12:00:00.250Z": utc_datetime("2025-01-02T12:00:00.250"),
        "2025-01-02T01:00:00+05:30": utc_datetime("2025-01-01T19:30"),
        "2025-01-02T12:00-0800": utc_datetime("2025-01-02T20:00"),
        **dict.fromkeys(
            [
                "2025-01-02T12:00:00",
                "2025-02-30T12:00:00Z",
                "2025-01-02T12:00:00Z\n",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate(spark, clock.parse_instant, cases, "string") == cases


def test_extracts_date_and_hour_in_utc(spark):
    timestamps = [
        utc_datetime("2025-01-01T00:00"),
        utc_datetime("2024-12-31T23:59:59.999999"),
        utc_datetime("1969-12-31T23:59:59.5"),
    ]
    assert evaluate(spark, clock.utc_date, timestamps, "timestamp") == {
        ts: ts.date() for ts in timestamps
    }
    assert evaluate(spark, clock.utc_hour, timestamps, "timestamp") == {
        ts: ts.hour for ts in timestamps
    }


def test_stable_uuid_is_valid_and_avoids_concatenation_collisions(spark):
    ids = evaluate(
        spark,
        stable_uuid,
        [("a", "bc"), ("ab", "c"), ('a","b', "c"), ("a", 'b","c')],
        "string",
        "string",
    )
    assert len(set(ids.values())) == len(ids)
    assert all(
        re.fullmatch("[0-9a-f-]{36}", value) and uuid.UUID(value).version == 3
        for value in ids.values()
    )
