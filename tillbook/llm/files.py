"""Binary file I/O on shared storage for Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from tillbook.sources.folders import Folder


def prepare_task_dir(spark: SparkSession, path: str) -> str:
    """Create a directory and return its absolute path, as required by tasks."""
    folder = Folder(spark, path)
    folder.create()
    return folder.path


@lru_cache(maxsize=16)
def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe="/:@"))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[NativeFile]:
    """Open a hidden temp file for writing and rename it on success, so failed tasks never expose partial output."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    fs.move(temp_path, f"{path}/{name}")


def open_file(folder: str, name: str) -> NativeFile:
    """Open a file for sequential or random-access reads."""
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")
