"""Versioned Parquet tables that can be replaced atomically without a table format.

Tables are never overwritten in place. Each write goes to a new subdirectory and is committed by a
marker file, so an interrupted job leaves either the old or the new version intact, and a job can
read the version it is replacing. Only one writer per table is supported at a time.
"""

import hashlib
import re
import uuid
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.basics import null_to_empty
from tillbook.functions.clock import in_date_range, utc_date
from tillbook.model import PARTITION_COLUMNS, TABLE_SCHEMAS, TIME_COLUMNS, to_ddl
from tillbook.operators.rows import empty_df
from tillbook.session import run_concurrently
from tillbook.sources.folders import Folder, create_run_folder

SNAPSHOT = "snapshot"
BATCH = "batch"
_MONTH_COLUMN = "utc_month"
# Hexadecimal IDs make up most of a table's size, and Spark's default codec compresses them poorly.
_COMPRESSION = "zstd"
_COMMIT_MARKER_PATTERN = re.compile(
    r"(?P<folder>(?P<kind>[a-z]+)-(?P<number>\d+)-\w+)\.committed"
)

DateRange = tuple[date, date]


class TableVersion(NamedTuple):
    """The version number and directory of a single write."""

    number: int
    path: str


class StagedWrite(NamedTuple):
    """Written rows that become visible to the table's readers only after ``commit`` is called."""

    rows: DataFrame
    commit: Callable[[], None]


class Table:
    """A versioned table stored under ``root/name``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self._folder = Folder(spark, f"{root}/{name}")
        self._partition_columns = PARTITION_COLUMNS.get(name, [])

    def versions(self, kind: str = SNAPSHOT) -> list[TableVersion]:
        """List the committed versions of ``kind``, oldest first, deduplicating retries by version number."""
        markers = filter(
            None, map(_COMMIT_MARKER_PATTERN.fullmatch, sorted(self._folder.names()))
        )
        version_dirs = {
            int(marker["number"]): marker["folder"]
            for marker in markers
            if marker["kind"] == kind
        }
        return [
            TableVersion(number, f"{self._folder.path}/{version_dirs[number]}")
            for number in sorted(version_dirs)
        ]

    def _new_version(
        self, kind: str = SNAPSHOT, number: int | None = None
    ) -> TableVersion:
        if number is None:
            if self.versions(BATCH):
                raise ValueError(
                    f"A stream keeps the table {self._folder.path}; write to another folder."
                )
            number = (
                max((version.number for version in self.versions(kind)), default=0) + 1
            )
        return TableVersion(
            number, f"{self._folder.path}/{kind}-{number:09d}-{uuid.uuid4().hex}"
        )

    def _commit(self, version: TableVersion) -> None:
        self._folder.touch(f"{version.path.rpartition('/')[2]}.committed")

    def draft(
        self, df: DataFrame, kind: str = SNAPSHOT, number: int | None = None
    ) -> StagedWrite:
        """Stage ``df`` as the next version of ``kind``, or as version ``number`` if given, without committing."""
        version = self._new_version(kind, number)
        if time_column := TIME_COLUMNS.get(self.name):
            with_month_df = df.withColumn(
                _MONTH_COLUMN, F.trunc(utc_date(time_column), "month")
            )
            writer = with_month_df.sortWithinPartitions(
                _MONTH_COLUMN, time_column
            ).write.partitionBy(_MONTH_COLUMN)
        else:
            writer = df.write.partitionBy(*self._partition_columns)
        writer.parquet(version.path, compression=_COMPRESSION)
        return StagedWrite(
            self.scan(version, df.schema), partial(self._commit, version)
        )

    def write(
        self, df: DataFrame, kind: str = SNAPSHOT, number: int | None = None
    ) -> DataFrame:
        """Stage and commit ``df``, and return the written rows."""
        staged_write = self.draft(df, kind, number)
        staged_write.commit()
        return staged_write.rows

    def write_files(self, write_fn: Callable[[str], None]) -> TableVersion:
        """Write a non-Parquet snapshot by calling ``write_fn`` with the new version's path, then commit it."""
        version = self._new_version()
        write_fn(version.path)
        self._commit(version)
        return version

    def scan(
        self,
        version: TableVersion,
        schema: StructType | str | None,
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Read one version, pruning partitions outside ``date_range`` if the table is partitioned by month."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(version.path)
        if date_range and _MONTH_COLUMN in df.columns:
            df = df.filter(
                F.col(_MONTH_COLUMN).between(
                    date_range[0].replace(day=1), date_range[1]
                )
            )
        # Spark reads an empty partition value back as null.
        return df.withColumns(
            {name: null_to_empty(name) for name in self._partition_columns}
        ).drop(_MONTH_COLUMN)

    def current(self, date_range: DateRange | None = None) -> DataFrame | None:
        """Return the latest snapshot, or None if the table was never written. Raise if it has uncompacted batches."""
        snapshots = self.versions()
        batches = self.versions(BATCH)
        if batches and not (snapshots and snapshots[-1].number >= batches[-1].number):
            raise ValueError(
                f"A stream is still writing {self._folder.path}; read it with read_live_table."
            )
        if not snapshots:
            return None
        if columns := TABLE_SCHEMAS.get(self.name):
            return self.scan(snapshots[-1], to_ddl(columns), date_range).select(
                *columns
            )
        return self.scan(snapshots[-1], None)


def commit_all(staged_writes: Mapping[str, StagedWrite]) -> dict[str, DataFrame]:
    """Commit staged writes in the order given, and return their DataFrames by table name."""
    for staged_write in staged_writes.values():
        staged_write.commit()
    return {name: staged_write.rows for name, staged_write in staged_writes.items()}


def find_table(
    spark: SparkSession, root: str, name: str, date_range: DateRange | None = None
) -> DataFrame | None:
    """Read a versioned table under ``root``, falling back to ``name.parquet``. Return None if neither exists."""
    snapshot_df = Table(spark, root, name).current(date_range)
    if snapshot_df is not None:
        return snapshot_df
    plain_parquet = Folder(spark, f"{root}/{name}.parquet")
    if name in TABLE_SCHEMAS and plain_parquet.exists():
        return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            plain_parquet.path
        )
    return None


def read_table(
    spark: SparkSession, root: str, name: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read a table with ``find_table``, optionally filtered to an inclusive ``date_range``. Raise if it is missing."""
    df = find_table(spark, root, name, date_range)
    if df is None:
        raise FileNotFoundError(f"There is no table {name} in {root}.")
    return (
        df.filter(in_date_range(TIME_COLUMNS[name], *date_range)) if date_range else df
    )


def get_data_version(spark: SparkSession, root: str, *names: str) -> str:
    """Return a short hash that changes only when one of the given tables is rewritten."""

    def get_fingerprint(name: str) -> str:
        snapshots = Table(spark, root, name).versions()
        return (
            snapshots[-1].path
            if snapshots
            else Folder(spark, f"{root}/{name}.parquet").stamp()
        )

    return hashlib.sha256("\n".join(map(get_fingerprint, names)).encode()).hexdigest()[
        :32
    ]


class Warehouse:
    """The collection of tables that a job reads and replaces.

    Writes go to ``root``, which defaults to a temporary shared directory. Tables not yet written
    there are read from the read-only ``seed_dir``, giving the job copy-on-write semantics.
    ``seeded`` restricts this fallback to the listed tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed_dir: str | None = None,
        seeded: Collection[str] = tuple(TABLE_SCHEMAS),
    ):
        self.spark = spark
        self.root = root or create_run_folder(spark)
        self.seed_dir = seed_dir
        self._seeded = seeded if seed_dir else ()

    def _find(self, name: str) -> DataFrame | None:
        df = find_table(self.spark, self.root, name)
        return (
            find_table(self.spark, self.seed_dir, name)
            if df is None and name in self._seeded
            else df
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, raising ``FileNotFoundError`` if it does not exist."""
        df = self._find(name)
        if df is None:
            raise FileNotFoundError(
                f"There is no table {name} in {self.seed_dir or self.root}."
            )
        return df

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table, or return an empty DataFrame with its schema if it does not exist."""
        df = self._find(name)
        return empty_df(self.spark, TABLE_SCHEMAS[name]) if df is None else df

    def table(self, name: str) -> Table:
        """Return a handle to a versioned table under ``root``."""
        return Table(self.spark, self.root, name)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows, including audit columns."""
        return self.table(name).write(df)

    def draft_all(self, tables: Mapping[str, DataFrame]) -> dict[str, StagedWrite]:
        """Stage new versions of several tables concurrently."""
        write_tasks = (
            partial(self.table(name).draft, df) for name, df in tables.items()
        )
        return dict(zip(tables, run_concurrently(self.spark, *write_tasks)))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables, staging all writes before committing them in the order given."""
        return commit_all(self.draft_all(tables))
