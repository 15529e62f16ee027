"""Jobs that ingest entities into the raw table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import first_matching_label
from tillbook.model import ENTITY_KEY, ENTITY_TYPES, SOURCES
from tillbook.operators.filling import zero_fill_with_total
from tillbook.operators.merging import latest_per_key
from tillbook.operators.ranking import with_exclusive_cumsum
from tillbook.plans.extract import entities
from tillbook.sources.channels import CHANNELS
from tillbook.sources.folders import create_run_folder, stage
from tillbook.sources.landing import read_exports, restore_exports, with_archived_names
from tillbook.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)


def assign_raw_ids(parsed_files: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the files' entities with a ``raw_id`` that increases in arrival order and exceeds all existing ids.

    Each file reserves a range of ids, so only file metadata is sorted, not the documents.
    """
    arrival_order = ["arrived_at", "file_id", "file_name"]
    id_ranges = with_exclusive_cumsum(
        parsed_files.select(*arrival_order, "longest_array"),
        arrival_order,
        "longest_array",
        "reserved",
    )
    max_raw_id = existing.agg(F.greatest(F.max("raw_id"), F.lit(0))).scalar()
    offset = (F.col("reserved") + F.col("element_no") - 1) * len(ENTITY_TYPES)
    raw_id = (
        max_raw_id
        + offset
        + F.array_position(F.lit(list(ENTITY_TYPES)), F.col("entity_type"))
    )
    incoming = entities.explode_entities(
        parsed_files.join(id_ranges.drop("longest_array"), arrival_order, "left"),
        "reserved",
    )
    return incoming.withColumn("raw_id", raw_id).drop("reserved")


def merge_raw(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest document per entity, with the merge ``action`` and the prior id and version count.

    An incoming document replaces the existing one unless the latter is newer. Existing entities keep their ``raw_id``.
    """
    versions = existing.withColumn("landed", F.lit(False)).unionByName(
        incoming.withColumn("landed", F.lit(True))
    )
    existing_version = F.when(~F.col("landed"), F.struct("created_at", "raw_id"))
    merged = latest_per_key(
        versions,
        ENTITY_KEY,
        ["created_at", "landed", "raw_id"],
        F.max(existing_version)["raw_id"].alias("stored_raw_id"),
        F.count(existing_version).alias("stored_versions"),
    )
    action = first_matching_label(
        {"inserted": F.col("stored_versions") == 0, "updated": F.col("landed")}
    ).otherwise("kept")
    return merged.withColumns(
        {"raw_id": F.ifnull("stored_raw_id", "raw_id"), "action": action}
    ).drop("landed")


def _warn_about_missing_files(parsed_files: DataFrame, sources: Sequence[str]) -> None:
    expected = [
        (source, file) for source in sources for file in CHANNELS[source].export_files
    ]
    counts = [
        F.count_if((F.col("source_name") == name) & F.col("file_name").contains(file))
        for name, file in expected
    ]
    for (name, file), count in zip(expected, parsed_files.select(*counts).first()):
        if not count:
            log.warning("No %s arrived from %s; going on without it.", file, name)


def extract(
    warehouse: Warehouse,
    files: DataFrame,
    source: str | None = None,
    archive: DataFrame | None = None,
) -> DataFrame:
    """Upsert entities from ``files``, optionally filtered by ``source``, into the raw table and return the table.

    Unreadable files are quarantined in the ``unreadable_files`` table, under their ``archive`` names if they were
    restored from one. Reprocessing the same files adds no rows.
    """
    if source is not None:
        if source not in SOURCES:
            raise ValueError(
                f"Unknown source {source!r}; expected one of {', '.join(SOURCES)}."
            )
        files = files.filter(F.col("source_name") == source)
    parsed_files = stage(entities.parse_feed_files(files))
    _warn_about_missing_files(parsed_files, [source] if source else SOURCES)
    existing = warehouse.read_or_empty("raw_data")
    unreadable_files = with_archived_names(
        entities.get_unreadable_files(parsed_files), archive
    )
    quarantined_files = warehouse.read_or_empty("unreadable_files").unionByName(
        unreadable_files
    )
    written_tables = warehouse.replace_all(
        {
            "raw_data": merge_raw(existing, assign_raw_ids(parsed_files, existing)),
            "unreadable_files": latest_per_key(
                quarantined_files, ["file_id"], ["arrived_at"]
            ),
        }
    )
    return written_tables["raw_data"]


def restore_landing_dir(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``feed_files`` to a temporary landing directory and return its path."""
    landing_dir = create_run_folder(spark)
    restore_exports(read_table(spark, data_dir, "feed_files"), landing_dir)
    return landing_dir


def extract_all_sources(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Replay the archived export files from a landing directory into a separate raw table."""
    files = read_exports(spark, restore_landing_dir(spark, data_dir))
    raw = extract(
        Warehouse(spark, output_dir),
        files,
        source,
        read_table(spark, data_dir, "feed_files"),
    )
    return raw.select(*ENTITY_KEY, "file_id", "element_no", "created_at", "data")


def raw_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archived export files into the existing raw table and return the action taken for each entity."""
    warehouse = Warehouse(spark, output_dir, seed_dir=data_dir)
    raw = extract(warehouse, warehouse.read("feed_files"))
    return raw.select(
        *ENTITY_KEY, "action", "created_at", "stored_raw_id", "stored_versions", "data"
    )


def extract_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and entities per source and in total, including duplicates."""
    return zero_fill_with_total(
        entities.summarize_feed_files(read_table(spark, data_dir, "feed_files")),
        "source_name",
        SOURCES,
    )


def unreadable_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return export files that need to be resent because they are empty, malformed or from an unknown source."""
    files = entities.get_unreadable_files(
        entities.parse_feed_files(read_table(spark, data_dir, "feed_files"))
    )
    return files.withColumn("body_bytes", F.octet_length("body").cast("bigint")).drop(
        "body"
    )
