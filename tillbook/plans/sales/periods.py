"""Sales reports by time period, based on order creation time in UTC."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero, make_struct
from tillbook.functions.clock import utc_midnight, utc_date, utc_hour
from tillbook.functions.money import dollars
from tillbook.operators.filling import fill_missing_days, zero_fill
from tillbook.plans.facts import read_completed_orders, order_totals, sum_where


def relative_periods(as_of: datetime) -> dict[str, tuple[datetime, datetime]]:
    """Return the start and end of each named period relative to ``as_of``. Weeks start on Monday."""
    as_of = as_of.astimezone(UTC) if as_of.tzinfo else as_of.replace(tzinfo=UTC)
    today = utc_midnight(as_of.date())
    month_start = today.replace(day=1)
    return {
        "today": (today, as_of),
        "yesterday": (today - timedelta(days=1), today),
        "this_week": (today - timedelta(days=today.weekday()), as_of),
        "last_month": ((month_start - timedelta(days=1)).replace(day=1), month_start),
    }


def relative_period_sales(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 1, 10, 18, tzinfo=UTC),
) -> DataFrame:
    """Aggregate sales for today, yesterday, this week and last month relative to ``as_of`` in a single scan."""
    periods = relative_periods(as_of)
    starts, ends = zip(*periods.values())
    created_at = F.col("created_at")

    def aggregate_period(name: str, start: datetime, end: datetime) -> Column:
        in_period = (created_at >= start) & (created_at < end)
        return make_struct(
            period_name=F.lit(name),
            period_start=F.lit(start),
            period_end=F.lit(end),
            order_count=F.count_if(in_period),
            revenue=sum_where(in_period),
        )

    orders = read_completed_orders(
        spark, data_dir, (min(starts).date(), max(ends).date())
    )
    period_totals = F.array(
        *(aggregate_period(name, *bounds) for name, bounds in periods.items())
    )
    return orders.agg(period_totals.alias("periods")).select(F.inline("periods"))


def sales_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 2)
) -> DataFrame:
    """Return the order count and the sums of recorded subtotal, tax, tips and revenue for ``day``."""
    orders = read_completed_orders(spark, data_dir, (day, day))
    return orders.agg(
        F.lit(day).alias("order_date"),
        F.count("*").alias("order_count"),
        *(
            null_to_zero(F.sum(name)).alias(name)
            for name in ("subtotal", "tax_amount", "tip_amount")
        ),
        null_to_zero(F.sum("total_amount")).alias("revenue"),
    )


def hourly_sales_on_date(
    spark: SparkSession, data_dir: str, day: date = date(2025, 1, 3)
) -> DataFrame:
    """Return hourly sales for ``day``, zero-filled to cover all 24 hours."""
    orders = read_completed_orders(spark, data_dir, (day, day))
    hourly = orders.groupBy(utc_hour("created_at").alias("hour_of_day")).agg(
        *alias_columns(**order_totals())
    )
    return zero_fill(hourly, "hour_of_day", range(24))


def daily_revenue_first_week(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2025, 1, 1),
    end_date: date = date(2025, 1, 7),
) -> DataFrame:
    """Return zero-filled daily sales from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"The period ends on {end_date}, before it starts on {start_date}."
        )
    orders = read_completed_orders(spark, data_dir, (start_date, end_date))
    daily = orders.groupBy(utc_date("created_at").alias("order_date")).agg(
        *alias_columns(**order_totals())
    )
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    return zero_fill(daily, "order_date", days).withColumn(
        "revenue_dollars", dollars("revenue")
    )


def delivery_order_trend(
    spark: SparkSession, data_dir: str, trailing_days: int = 7
) -> DataFrame:
    """Return daily delivery sales with date gaps filled and a trailing average of the order count."""
    deliveries = read_completed_orders(spark, data_dir).filter(
        F.col("fulfillment_method") == "DELIVERY"
    )
    daily = fill_missing_days(
        deliveries.groupBy(utc_date("created_at").alias("day")).agg(
            *alias_columns(**order_totals())
        ),
        "day",
    )
    is_same_day = F.col("age") == 0
    return (
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "age").alias("order_date"))
        .agg(
            *(
                F.max(F.when(is_same_day, F.col(name))).alias(name)
                for name in ("order_count", "revenue")
            ),
            F.avg("order_count").alias("trailing_average"),
        )
        .filter(F.col("order_count").isNotNull())
    )
