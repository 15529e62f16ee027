"""Directory helpers for Hadoop-compatible file systems, and shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import temporary_settings

Stage = Callable[[DataFrame], DataFrame]

# Without this, shuffle files stay on the executors' disks until their plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A directory that may not exist yet. ``path`` is its fully qualified path, including the scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        input_path = self._hadoop_path(str(path))
        self._files = input_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._folder = self._files.makeQualified(input_path)
        self.path: str = self._folder.toString()

    def exists(self) -> bool:
        """Return whether the path exists, as either a directory or a file."""
        return self._files.exists(self._folder)

    def is_directory(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._folder)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._folder).getLength()

    def stamp(self) -> str:
        """Return a fingerprint of path, size and modification time, to detect added, removed or replaced files."""
        return f"{self.path} {self.size()} {self._files.getFileStatus(self._folder).getModificationTime()}"

    def names(self) -> list[str]:
        """List the names of the directory's direct children."""
        if not self.exists():
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._folder)
        )
        # Fetch the listing as a single "{path,path}" string to avoid one JVM call per name.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(f",{self.path}/")[1:]

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._folder)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        self.write(name, b"")

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(
            self._files.create(self._hadoop_path(self._folder, name), False)
        ) as file:
            file.write(content)

    def new_temporary_child(self) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = self._hadoop_path(self._folder, f"tillbook-{uuid.uuid4().hex}")
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def working_child(self) -> Iterator[str]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        child = self.new_temporary_child()
        try:
            yield child
        finally:
            self._files.delete(self._hadoop_path(child), True)


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share: the session's ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = Folder(spark, Path(tempfile.gettempdir()).as_uri()).new_temporary_child()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_run_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return Folder(spark, get_shared_root(spark)).new_temporary_child()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame to shared storage, computing it once and truncating its lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a wide DataFrame as Parquet on shared storage, so downstream reads can prune columns."""
    return _materialize_to_parquet(
        rows, f"{create_run_folder(rows.sparkSession)}/staged"
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``stage`` function for long jobs. Shuffle files are deleted after each step, and staged data on exit."""
    with Folder(spark, get_shared_root(spark)).working_child() as scratch_dir:

        def materialize(rows: DataFrame) -> DataFrame:
            with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
                return _materialize_to_parquet(
                    rows, f"{scratch_dir}/{uuid.uuid4().hex}"
                )

        yield materialize
