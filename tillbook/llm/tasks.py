"""Helpers for running Python generators in Spark tasks over size-bounded Arrow batches."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import tillbook
from tillbook.sources.folders import Folder, create_run_folder

_DECODE_BATCH_ROWS = 256
_OUTPUT_BATCH_BYTES = 4 << 20
_BYTES_PER_VALUE = 64
_contexts_with_library = WeakSet()


def _distribute_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not need to be installed on them."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(tillbook.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, create_run_folder(spark))
    name = f"tillbook-{uuid.uuid4().hex}.zip"
    folder.write(name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(spark.sparkContext)


def _weight(row: tuple) -> int:
    size_bytes = _BYTES_PER_VALUE * len(row)
    for value in row:
        if isinstance(value, (bytes, str)):
            size_bytes += len(value)
        elif isinstance(value, np.ndarray):
            size_bytes += value.nbytes
    return size_bytes


def batch_by_bytes(rows: Iterable[tuple], batch_bytes: int) -> Iterator[list[tuple]]:
    """Batch consecutive rows, flushing each batch once its estimated memory size reaches ``batch_bytes``."""
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += _weight(row)
        if size_bytes >= batch_bytes:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _decode_arrow_column(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_ROWS):
            yield from zip(
                *map(
                    _decode_arrow_column, batch.slice(start, _DECODE_BATCH_ROWS).columns
                )
            )


def map_partitions(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform`` as tuples. Integer arrays are passed as NumPy arrays."""
    _distribute_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_bytes(transform(_rows(batches)), _OUTPUT_BATCH_BYTES):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch), arrow_schema.types)),
                schema=arrow_schema,
            )

    return rows.mapInArrow(process_batches, spark_schema)


def map_rows(
    rows: DataFrame, transform: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map ``transform`` over the rows, passing each row's values as positional arguments."""
    return map_partitions(
        rows,
        lambda partition: chain.from_iterable(starmap(transform, partition)),
        schema,
    )


def unnest(rows: DataFrame) -> DataFrame:
    """Zip and explode all array columns, which must be of equal length, repeating the other columns."""
    array_cols = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    return rows.select(
        *(name for name in rows.columns if name not in array_cols),
        F.inline(F.arrays_zip(*array_cols)),
    )
