import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import write_tables
from tillbook.session import build_session
from tillbook.sources.folders import Folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session whose time zone has DST and a half-hour offset. Results must not depend on the zone.

    Failed tasks are retried, as they would be on a cluster.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def tables(tmp_path_factory):
    """Return a function that writes the given rows to a new data directory, leaving all other tables empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def stop_at(monkeypatch):
    """Interrupt a job just before it commits the version whose path contains ``text``, or after if ``committed``."""
    original_touch = Folder.touch

    @contextmanager
    def interrupt_commit(text: str, committed: bool = False):
        def touch_or_interrupt(folder: Folder, name: str) -> None:
            should_interrupt = text in f"{folder.path}/{name}"
            if committed or not should_interrupt:
                original_touch(folder, name)
            if should_interrupt:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "touch", touch_or_interrupt)
            with pytest.raises(
                (InterruptedError, StreamingQueryException), match="stopped by the test"
            ):
                yield

    return interrupt_commit


@pytest.fixture
def settings(spark):
    """Override the Spark session configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
