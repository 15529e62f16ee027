import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillbook import plain_sql
from tillbook.cli import main
from tillbook.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.repeated_passages, jobs.near_duplicate_groups, jobs.archived_pages]
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(plain_sql.statement(job.__name__)).to_arrow_table()
    actual_df = job(spark, sample_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("job", [jobs.packed_sequences, jobs.token_shards])
def test_sequences_have_little_padding(spark, sample_dir, job):
    lengths_df = (
        job(spark, sample_dir)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"))
    )
    max_length, mean_length = lengths_df.agg(F.max("length"), F.avg("length")).first()
    assert 0.98 * 4096 < mean_length <= max_length <= 4096


def test_jobs_run_from_cli(spark, samples, capsys):
    assert main(["maximal_chats", str(samples / "sf0.001"), "--json"], jobs.JOBS) == 0
    assert json.loads(capsys.readouterr().out.splitlines()[0])["rendered"].startswith(
        "<|im_start|>"
    )
