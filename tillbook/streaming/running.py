"""Utilities for starting streaming queries and reading stored tables as streams."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import run_concurrently, clone_session
from tillbook.sources.folders import Folder
from tillbook.sources.warehouse import Table, Warehouse, get_data_version, read_table
from tillbook.streaming.live_table import LiveTable

REPLAY_BATCHES = 3
BATCH_BYTES = 1 << 30

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


@dataclass
class StreamingJob:
    """A started streaming query and its output tables, with the primary table first."""

    query: StreamingQuery
    tables: Sequence[LiveTable]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate, compact its output tables and return the primary table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return run_concurrently(
            self.tables[0].spark, *(table.compact for table in self.tables)
        )[0]


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    tables: Sequence[LiveTable],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingJob:
    """Start a ``foreachBatch`` query that runs every ``trigger_interval``, or with ``availableNow`` if unset.

    Batch IDs start at 0 for a new query, so tables already written by another job are rejected.
    """
    is_new_query = not Folder(tables[0].spark, tables[0].checkpoint_dir).exists()
    if is_new_query and any(table.was_written() for table in tables):
        raise ValueError(
            "Another job has written this stream's tables; give the stream a folder of its own."
        )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    return StreamingJob(
        writer.start(checkpointLocation=tables[0].checkpoint_dir), tables
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist and fully materialize a micro-batch for subsequent writes, then unpersist it on exit.

    Stateful queries need this even for a single write: state is only committed for partitions
    that are read, and Spark may skip reading them when the other side of a join is empty.
    """
    batch.persist()
    try:
        batch.write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()


def create_stateful_session(source_df: DataFrame) -> SparkSession:
    """Create a session that uses the RocksDB state store, since state without a watermark outgrows the heap.

    State partitions are fixed when the query first starts and are never coalesced. Use one per core, or
    for a large table one per input split, capped at the session's shuffle partition count.
    """
    spark = source_df.sparkSession
    capped_partitions = min(
        source_df.rdd.getNumPartitions(), int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    return clone_session(
        spark,
        {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            _SHUFFLE_PARTITIONS_KEY: str(
                max(capped_partitions, spark.sparkContext.defaultParallelism)
            ),
        },
    )


def compute_bytes_per_batch(source: Folder, batches: int) -> int:
    """Return a byte limit that splits the source into at least ``batches`` micro-batches, capped at ``BATCH_BYTES``."""
    return max(min(BATCH_BYTES, source.size() // batches), 1)


def unseen_rows(rows: DataFrame, inbox: str) -> DataFrame:
    """Return the rows not yet staged in ``inbox``. Intended for history tables with immutable record versions."""
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(inbox)
    return rows.exceptAll(staged_df) if staged_df.inputFiles() else rows


def weighted_changes(rows: DataFrame, inbox: str) -> DataFrame:
    """Diff ``rows`` against the changelog in ``inbox``, returning each changed row with its count delta as ``weight``.

    An update emits the old values with weight -1 and the new values with weight 1. The ``revision`` column
    distinguishes identical changes from different loads.
    """
    current_df = rows.withColumn("weight", F.lit(1).cast("long"))
    negated_df = (
        rows.sparkSession.read.schema(current_df.schema)
        .parquet(inbox)
        .withColumn("weight", -F.col("weight"))
    )
    changes_df = (
        current_df.unionByName(negated_df)
        .groupBy(*rows.columns)
        .agg(F.sum("weight").alias("weight"))
    )
    return changes_df.filter("weight != 0").withColumn(
        "revision", F.lit(uuid.uuid4().hex)
    )


def with_weight(stream_df: DataFrame) -> DataFrame:
    """Add a ``weight`` of 1 if the column is missing, treating unweighted rows as inserts."""
    return (
        stream_df
        if "weight" in stream_df.columns
        else stream_df.withColumn("weight", F.lit(1))
    )


def stream_table(
    warehouse: Warehouse,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    inbox: str,
    batches: int,
    session: SparkSession | None = None,
    news: Callable[[DataFrame, str], DataFrame] = unseen_rows,
    also_reads: Sequence[str] = (),
) -> DataFrame:
    """Read a stored table as a stream of size-limited micro-batches, with ``transform`` applied.

    An unversioned directory is streamed in place. A single file or a snapshot is overwritten rather than appended to,
    so each run appends the changes computed by ``news`` to the staging directory ``inbox`` and streams from there.
    An interrupted append is completed by the next run.
    """
    spark = warehouse.spark
    source_df = read_table(warehouse.spark, warehouse.seed_dir, table)

    def read_stream(source: Folder, schema: StructType) -> DataFrame:
        reader = (session or spark).readStream.option(
            "maxBytesPerTrigger", compute_bytes_per_batch(source, batches)
        )
        return reader.schema(schema).parquet(source.path)

    folder = Folder(spark, f"{warehouse.seed_dir}/{table}.parquet")
    if folder.is_directory() and not Table(spark, warehouse.seed_dir, table).versions():
        return transform(read_stream(folder, source_df.schema))
    folder = Folder(spark, f"{warehouse.root}/{inbox}")
    folder.create()
    changes_df = news(transform(source_df), folder.path)
    version_marker = (
        f"_has_{get_data_version(spark, warehouse.seed_dir, table, *also_reads)}"
    )
    if version_marker not in folder.names():
        rows_per_file = math.ceil(transform(source_df).count() / batches)
        changes_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            folder.path, "append"
        )
        folder.touch(version_marker)
    return read_stream(folder, changes_df.schema)
