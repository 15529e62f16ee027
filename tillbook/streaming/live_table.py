"""A keyed merge-on-read table whose upsert cost is proportional to the micro-batch size."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.rows import empty_df, union_all
from tillbook.sources.warehouse import BATCH, SNAPSHOT, TableVersion, Warehouse

BATCHES_PER_SNAPSHOT = 32


class LiveTableSpec(NamedTuple):
    """A live table's name, schema and ``merge`` function, which reduces rows across batches to one per key.

    ``merge`` receives rows with a ``batch_no`` column and must accept its own output as input. If it is
    omitted, the table is an append-only log.
    """

    name: str
    columns: dict[str, str]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows


class LiveTable:
    """A table that stores each micro-batch separately and merges the batches on read.

    Batches are compacted into a regular warehouse snapshot periodically and at the end of a run.
    Writes are versioned by batch ID, so they are idempotent when Spark replays a batch after a restart.
    """

    def __init__(self, warehouse: Warehouse, layout: LiveTableSpec):
        self.spark = warehouse.spark
        self.checkpoint_dir = f"{warehouse.root}/{layout.name}/checkpoint"
        self._table = warehouse.table(layout.name)
        self._nothing = empty_df(warehouse.spark, layout.columns)
        self._merge = layout.merge

    def _parts(
        self, before: float = float("inf")
    ) -> tuple[list[TableVersion], list[TableVersion]]:
        snapshot = [
            version
            for version in self._table.versions(SNAPSHOT)
            if version.number < before
        ][-1:]
        last_compacted_id = snapshot[0].number if snapshot else -1
        return snapshot, [
            version
            for version in self._table.versions(BATCH)
            if last_compacted_id < version.number < before
        ]

    def _scan(self, versions: list[TableVersion]) -> DataFrame:
        version_dfs = [
            self._table.scan(version, self._nothing.schema).withColumn(
                "batch_no", F.lit(version.number)
            )
            for version in versions
        ]
        return union_all(
            version_dfs or [self._nothing.withColumn("batch_no", F.lit(0))]
        )

    def was_written(self) -> bool:
        """Return whether the table has a committed batch or snapshot."""
        return any(self._parts())

    def rows(self, before: int) -> DataFrame:
        """Return the rows stored by batches earlier than ``before``, without merging them."""
        snapshot, batches = self._parts(before)
        return self._scan(snapshot + batches)

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        snapshot, batches = self._parts()
        df = self._scan(snapshot + batches)
        return (self._merge(df) if batches else df).select(*self._nothing.columns)

    def upsert(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch, compact the table if due, and return the written rows."""
        written_df = self._table.write(
            rows.select(*self._nothing.columns), BATCH, batch_id
        )
        if (batch_id + 1) % BATCHES_PER_SNAPSHOT == 0:
            self.compact()
        return written_df

    def compact(self) -> DataFrame:
        """Compact the batches since the last snapshot into a new snapshot, and return the table."""
        _, batches = self._parts()
        if batches:
            self._table.write(self.read(), SNAPSHOT, batches[-1].number)
        return self.read()
