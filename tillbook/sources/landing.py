"""Read and restore channel export files in the landing directory.

A file's source is inferred from the prefix of its subdirectory or file name, as in
``square/orders.json`` or ``toast_pos_export.json``. A name that starts with
``at<epoch microseconds>_id<file id>_`` encodes the arrival time and file ID;
otherwise they are derived from the modification time and a hash of the name.
"""

import logging
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, present
from tillbook.model import SOURCES, TABLE_SCHEMAS
from tillbook.operators.rows import empty_df
from tillbook.session import clone_session
from tillbook.sources.folders import Folder

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_SOURCE_NAME_PATTERN = r"^(?:source=)?([^/_.]*)"
_ARRIVAL_AND_ID_PATTERN = r"(?:^|[/=])at(-?\d+)_id(-?\d+)_"


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Clone the session with settings tuned for small files.

    Most exports are a few kilobytes. By default Spark launches one read task per 32 files and one listing task per file.
    """
    return clone_session(
        spark,
        {
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
        },
    )


def _to_feed_files(files_df: DataFrame, landing: Folder) -> DataFrame:
    relative_path = F.substr("path", F.lit(len(landing.path) + 2))

    def extract_prefix_field(group_index: int) -> Column:
        return present(
            F.regexp_extract(relative_path, _ARRIVAL_AND_ID_PATTERN, group_index)
        ).try_cast("bigint")

    return files_df.select(
        *alias_columns(
            file_id=F.ifnull(
                extract_prefix_field(2), F.xxhash64(relative_path, "modificationTime")
            ),
            source_name=F.regexp_extract(relative_path, _SOURCE_NAME_PATTERN, 1),
            file_name=relative_path,
            arrived_at=F.ifnull(
                F.timestamp_micros(extract_prefix_field(1)), "modificationTime"
            ),
            body=F.col("content").cast("string"),
        )
    )


def _read_files(spark: SparkSession, landing: Folder) -> DataFrame:
    return _create_small_files_session(spark).read.load(
        landing.path, "binaryFile", recursiveFileLookup=True
    )


def _list_input_files(files_df: DataFrame) -> DataFrame:
    """Return a DataFrame's input file URIs in a ``value`` column, without copying the list out of the JVM."""
    spark = files_df.sparkSession
    jvm = files_df.sparkSession._jvm
    input_files = files_df._jdf.inputFiles()
    uris = spark.sparkContext._gateway.new_array(jvm.Object, len(input_files))
    jvm.System.arraycopy(input_files, 0, uris, 0, len(input_files))
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(
            jvm.java.util.Arrays.asList(uris), encoder
        ).toDF(),
        spark,
    )


def _find_zero_byte_files(files_df: DataFrame, landing: Folder) -> DataFrame:
    """Return the zero-byte files that Spark lists but skips on read. Their arrival time defaults to the current time."""
    path = F.url_decode(
        F.replace(
            F.regexp_replace("value", r"^(\w+):///", "$1:/"), F.lit("+"), F.lit("%2B")
        )
    )
    skipped_df = (
        _list_input_files(files_df)
        .select(path.alias("path"))
        .join(files_df, "path", "anti")
    )
    placeholder_df = skipped_df.withColumns(
        {"modificationTime": F.lit(None).cast("timestamp"), "content": F.lit("")}
    )
    return _to_feed_files(placeholder_df, landing).withColumn(
        "arrived_at", F.ifnull("arrived_at", F.current_timestamp())
    )


def read_exports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read one row per export file, including empty files, with the ``feed_files`` schema."""
    landing = Folder(spark, landing_dir)
    if not landing.exists():
        log.warning("The landing folder %s does not exist.", landing_dir)
        return empty_df(spark, TABLE_SCHEMAS["feed_files"])
    files_df = _read_files(spark, landing)
    return _to_feed_files(files_df, landing).unionByName(
        _find_zero_byte_files(files_df, landing)
    )


def read_exports_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int
) -> DataFrame:
    """Stream unprocessed export files with the same schema as ``read_exports``. Zero-byte files are skipped."""
    landing = Folder(spark, landing_dir)
    reader = _create_small_files_session(spark).readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return _to_feed_files(
        reader.load(landing.path, "binaryFile", _FILE_SCHEMA), landing
    )


def _write_to_mounted_folder(files_df: DataFrame, root: str) -> None:
    """Write files to their final paths from each task. A retried task overwrites its earlier output."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        temp_path = os.path.join(root, f".{uuid.uuid4().hex}")
        for batch in batches:
            for source in batch["source"].unique().to_pylist():
                os.makedirs(os.path.join(root, source), exist_ok=True)
            for source, name, body in zip(
                batch["source"].to_pylist(), batch["file"].to_pylist(), batch["body"]
            ):
                with open(temp_path, "wb") as handle:
                    handle.write(body.as_buffer())
                    handle.write(b"\n")
                os.replace(temp_path, os.path.join(root, source, name))
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
        "append"
    ).save()


def restore_exports(feed_files_df: DataFrame, landing_dir: str) -> None:
    """Restore archived exports to a landing directory for replay, one file per row.

    Spark's writer cannot set file names, so on HDFS and object stores each file gets its own partition directory.
    Source and file names are sanitized for use in paths; ``with_archived_names`` recovers the originals.
    """
    landing = Folder(feed_files_df.sparkSession, landing_dir)
    landing.create()
    safe_name = F.regexp_extract("file_name", r"[\w.-]{0,100}\z", 0)
    files_df = feed_files_df.select(
        *alias_columns(
            source=F.when(
                F.col("source_name").isin(*SOURCES), F.col("source_name")
            ).otherwise("other"),
            file=F.format_string(
                "at%d_id%d_%s", F.unix_micros("arrived_at"), "file_id", safe_name
            ),
            body=F.col("body"),
        )
    )
    if landing.path.startswith("file:"):
        _write_to_mounted_folder(files_df, landing.path.removeprefix("file:"))
    else:
        files_df.write.mode("append").partitionBy("source", "file").text(landing.path)


def restore_new_exports(feed_files_df: DataFrame, landing_dir: str) -> None:
    """Restore only the archived exports that are not already in the landing directory."""
    landing = Folder(feed_files_df.sparkSession, landing_dir)
    landing.create()
    existing_ids_df = _to_feed_files(
        _read_files(feed_files_df.sparkSession, landing), landing
    ).select("file_id")
    restore_exports(feed_files_df.join(existing_ids_df, "file_id", "anti"), landing_dir)


def with_archived_names(files_df: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Replace ``source_name`` and ``file_name`` with their original values from ``archive``, if provided."""
    if archive is None:
        return files_df
    names_df = archive.select("file_id", "source_name", "file_name")
    return (
        files_df.drop("source_name", "file_name")
        .join(names_df, "file_id")
        .select(files_df.columns)
    )
