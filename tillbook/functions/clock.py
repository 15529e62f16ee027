"""Date and timestamp helpers that are independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_ISO_MINUTE = r"\d{4}-\d\d-\d\dT\d\d:\d\d"
_ISO_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"

# IANA names that Spark accepts even though the JVM omits them from its available zone ids.
_UNLISTED_ZONES = ("EST", "HST", "MST", "GMT+0", "GMT-0")


def parse_instant(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with a zone offset; return null for any other input."""
    with_seconds = text.rlike(rf"^{_ISO_MINUTE}:\d\d(\.\d+)?{_ISO_ZONE}\z")
    without_seconds = text.rlike(rf"^{_ISO_MINUTE}{_ISO_ZONE}\z")
    normalized = F.when(with_seconds, text).when(
        without_seconds, F.regexp_replace(text, _ISO_MINUTE, "$0:00")
    )
    return normalized.try_cast("timestamp")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.floor(
        F.pmod(F.unix_seconds(instant), F.lit(DAY_SECONDS)) / HOUR_SECONDS
    ).cast("int")


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / HOUR_SECONDS) * HOUR_SECONDS
    )


def utc_midnight(day: date) -> datetime:
    """Return the start of the given day as a UTC datetime."""
    return datetime.combine(day, time(), UTC)


def in_date_range(instant: str, start_date: date, end_date: date) -> Column:
    """Check that a timestamp is in an inclusive UTC date range. Plain comparisons let scans skip row groups."""
    return (F.col(instant) >= utc_midnight(start_date)) & (
        F.col(instant) < utc_midnight(end_date + timedelta(days=1))
    )


def is_iana_zone(spark: SparkSession, column: str) -> Column:
    """Return true if the column exactly matches an IANA time zone name that Spark supports."""
    jvm_zones = (
        spark._jvm.java.time.ZoneId.getAvailableZoneIds()
        .toString()
        .strip("[]")
        .split(", ")
    )
    zones = [
        zone
        for zone in (*jvm_zones, *_UNLISTED_ZONES)
        if not zone.startswith("SystemV/")
    ]
    return F.expr(f"{column} IN ({', '.join(map(repr, zones))})")
