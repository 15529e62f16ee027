"""Test that results are unchanged when tasks fail after producing their output, including files, and are retried."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import to_multiset
from tillbook.llm import jobs


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path):
    """Return a function that makes the first attempt of every ``mapInArrow`` task fail after producing its output.

    Each failed attempt writes a marker file to the directory that the function returns.
    """
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_in_arrow_with_failure(df, transform, schema):
        def transform_then_fail(batches):
            yield from transform(batches)
            if (task_context := TaskContext.get()).attemptNumber() == 0:
                (tmp_path / str(task_context.taskAttemptId())).touch()
                raise ConnectionError("lost by the test")

        return original_map_in_arrow(df, transform_then_fail, schema)

    def inject_failures() -> Path:
        monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_failure)
        return tmp_path

    return inject_failures


@pytest.mark.parametrize("job", [jobs.token_shards, jobs.archived_pages])
def test_file_writes_are_idempotent_on_task_retry(
    spark, samples, lose_first_attempts, job
):
    data_dir = str(samples / "sf0.001")
    expected = to_multiset(job(spark, data_dir))
    failure_marker_dir = lose_first_attempts()
    assert to_multiset(job(spark, data_dir)) == expected
    assert expected and any(failure_marker_dir.iterdir())
