"""A week-ahead forecast of each site's daily revenue."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, null_to_zero, evaluate_once
from tillbook.functions.clock import utc_midnight, utc_date
from tillbook.plans.facts import (
    read_completed_orders,
    read_sites,
    sum_by_site,
    sum_where,
)
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse

DAYS_PER_WEEK = 7
_MEDIAN_WEIGHT = 0.75


def _weekday_factors(daily_revenue: DataFrame) -> Column:
    """Return mean revenue per weekday across all sites, from the forecast's first weekday. Only the ratios matter."""
    day = F.col("day")

    def weekday_mean(weekday: int) -> Column:
        occurrences = F.floor((weekday - F.min(day)) / DAYS_PER_WEEK)
        return F.greatest(
            F.try_divide(
                sum_where(F.pmod(day, DAYS_PER_WEEK) == weekday, "revenue"), occurrences
            ),
            F.lit(0.0),
        )

    return (
        daily_revenue.filter(day < 0)
        .agg(F.array(*map(weekday_mean, range(DAYS_PER_WEEK))))
        .scalar()
    )


def _blend_median_and_mean(values: Column) -> Column:
    """Return a weighted average of the median (minimises absolute error) and the mean (more stable), or 0 if empty."""

    def blend(sorted_values: Column) -> Column:
        size = F.size(sorted_values)
        lower, upper = (
            F.get(sorted_values, F.floor(n / 2).cast("int")) for n in (size - 1, size)
        )
        median = (lower + upper) / 2
        mean = F.try_divide(
            F.aggregate(sorted_values, F.lit(0.0), lambda acc, x: acc + x), size
        )
        return F.greatest(
            _MEDIAN_WEIGHT * median + (1 - _MEDIAN_WEIGHT) * mean, F.lit(0.0)
        )

    return evaluate_once(F.sort_array(F.array_compact(values)), blend)


def forecast_week(orders: DataFrame, locations: DataFrame, start: date) -> DataFrame:
    """Forecast seven days from ``start`` for each site with prior orders, alongside actual and prior-week revenue.

    The forecast is the site's deseasonalised level times a weekday factor. Factors are pooled across
    sites because a single site has too few orders to estimate weekly seasonality. Both are fitted on
    all days before ``start``; days without orders count as zero from the site's first order onward.
    """
    day = F.col("day")
    daily_revenue = checkpoint(
        sum_by_site(
            orders.filter(
                F.col("created_at")
                < utc_midnight(start + timedelta(days=DAYS_PER_WEEK))
            ),
            locations,
            {"revenue": F.sum("total_amount")},
            day=F.datediff(utc_date("created_at"), F.lit(start)),
        )
    )
    site_series = (
        daily_revenue.groupBy("location_name")
        .agg(
            *alias_columns(
                first_day=F.min(day),
                revenue=F.map_from_entries(F.collect_list(F.struct(day, "revenue"))),
            )
        )
        .filter(F.col("first_day") < 0)
        .withColumn("factors", _weekday_factors(daily_revenue))
    )

    def revenue_on(offset: Column) -> Column:
        return null_to_zero(F.try_element_at("revenue", offset))

    def factor_on(offset: Column) -> Column:
        return F.get("factors", F.pmod(offset, F.lit(DAYS_PER_WEEK)))

    past_days = F.sequence("first_day", F.lit(-1))
    level = _blend_median_and_mean(
        F.transform(
            past_days,
            lambda offset: F.try_divide(revenue_on(offset), factor_on(offset)),
        )
    )
    return (
        site_series.withColumn("level", level)
        .withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK - 1))))
        .select(
            "location_name",
            *alias_columns(
                forecast_date=F.date_add(F.lit(start), day),
                actual_revenue=revenue_on(day),
                baseline_revenue=revenue_on(day - DAYS_PER_WEEK),
                forecast_revenue=F.col("level") * factor_on(day),
            ),
        )
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the total absolute error, in cents, of the forecast and of the prior-week baseline."""
    actual = F.col("actual_revenue")
    return forecasts.agg(
        F.count("*").alias("site_days"),
        F.sum(F.abs(F.col("forecast_revenue") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.col("baseline_revenue") - actual)).alias("baseline_error"),
    )


def forecast_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2025, 1, 8),
) -> DataFrame:
    """Write the forecast for the week from ``start`` to ``revenue_forecast`` and its errors to ``forecast_errors``."""
    warehouse = Warehouse(spark, output_dir)
    week_forecast = forecast_week(
        read_completed_orders(spark, data_dir), read_sites(spark, data_dir), start
    )
    forecasts = warehouse.replace("revenue_forecast", week_forecast)
    warehouse.replace("forecast_errors", forecast_errors(forecasts))
    return forecasts
