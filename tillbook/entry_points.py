"""Registry of all jobs, reports and streams, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import streaming
from tillbook.plans import (
    assistant,
    catalog,
    charts,
    chat,
    extract,
    gold,
    insights,
    load,
    quality,
    sales,
)

PACKAGES = (
    extract,
    load,
    gold,
    catalog,
    quality,
    sales,
    charts,
    insights,
    chat,
    assistant,
    streaming,
)

ENTRY_POINTS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in PACKAGES for name in package.__all__
}
