"""Sales channel definitions. All channel-specific format handling is declared in this package."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.basics import case_when
from tillbook.model import SOURCES
from tillbook.sources.channels import doordash, square, toast
from tillbook.sources.channels.layout import Channel

CHANNELS = {
    channel.name: channel
    for channel in (doordash.CHANNEL, square.CHANNEL, toast.CHANNEL)
}


def dispatch_by_channel(
    build_expr: Callable[[Channel], Column], sources: Iterable[str] = SOURCES
) -> Column:
    """Build a CASE expression on ``source_name`` so that all channels are processed in a single scan."""
    return case_when(
        (F.col("source_name") == source, build_expr(CHANNELS[source]))
        for source in sources
    )
