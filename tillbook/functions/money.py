"""Exact arithmetic on amounts in cents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.json_values import integer_or_zero


def sum_cents(amounts: Column) -> Column:
    """Sum an array of optional JSON amounts; return 0 for a null array and null if any amount is invalid."""
    total = F.aggregate(
        amounts,
        F.expr("0L"),
        lambda acc, amount: F.try_add(acc, integer_or_zero(amount)),
    )
    return F.when(amounts.isNull(), 0).otherwise(total)


def unit_price(total: Column, quantity: Column) -> Column:
    """Floor-divide a line total by its quantity; return 0 unless the quantity is positive."""
    floored = F.call_function("div", total, quantity) - (total % quantity < 0).cast(
        "bigint"
    )
    return F.when(quantity > 0, floored).otherwise(0)


def dollars(cents: Column | str) -> Column:
    """Convert cents to an exact decimal dollar amount."""
    cents = F.col(cents) if isinstance(cents, str) else cents
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def whole_percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an integer percentage of ``total``, rounding half away from zero; 0 if the total is 0."""
    abs_part = F.abs(part.cast("decimal(20,0)"))
    abs_total = F.abs(total.cast("decimal(20,0)"))
    rounded = F.call_function("div", abs_part * 200 + abs_total, abs_total * 2)
    return (
        F.when(total == 0, 0)
        .when((part < 0) == (total < 0), rounded)
        .otherwise(-rounded)
        .cast("int")
    )
