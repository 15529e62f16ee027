"""Commands that take files or a question from the user, rather than working on stored tables alone."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.rows import values_to_df
from tillbook.plans.assistant.answers import answer_messages
from tillbook.plans.extract.jobs import extract
from tillbook.plans.load.run import UNASSIGNED_ACCOUNT
from tillbook.sources.catalog_files import read_catalog, read_menu_export
from tillbook.sources.landing import read_exports, read_exports_stream
from tillbook.sources.warehouse import Warehouse
from tillbook.streaming.ingest import ingest_exports
from tillbook.streaming.reading import read_live_table
from tillbook.streaming.running import BATCH_BYTES


def import_catalog(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Overwrite the warehouse's item catalog with a curated or promoted catalog file, or a directory of them."""
    return Warehouse(spark, output_dir).replace(
        "item_catalog", read_catalog(spark, path)
    )


def import_menu(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """Overwrite the warehouse's price list with a Square menu export."""
    return Warehouse(spark, output_dir).replace(
        "square_catalog", read_menu_export(spark, path)
    )


def archive_exports(
    spark: SparkSession, landing_dir: str, output_dir: str
) -> DataFrame:
    """Archive a landing directory's files as the ``feed_files`` table, which catalog jobs and replays read."""
    return (
        Warehouse(spark, output_dir)
        .replace("feed_files", read_exports(spark, landing_dir))
        .drop("body")
    )


def extract_folder(
    spark: SparkSession, landing_dir: str, output_dir: str, source: str | None = None
) -> DataFrame:
    """Ingest a directory of export files into the raw table and count entities by source, type and action."""
    raw_df = extract(
        Warehouse(spark, output_dir), read_exports(spark, landing_dir), source
    )
    return raw_df.groupBy("source_name", "entity_type", "action").agg(
        F.count("*").alias("entities")
    )


def watch_folder(
    spark: SparkSession, landing_dir: str, output_dir: str, interval: str | None = None
) -> DataFrame:
    """Ingest export files added since the last run, and keep polling if given an ``interval`` such as '1 minute'.

    A warehouse's raw table is populated by either this command or ``extract_folder``; mixing the two is an error.
    """
    raw_df = ingest_exports(
        read_exports_stream(spark, landing_dir, BATCH_BYTES),
        Warehouse(spark, output_dir),
        interval,
    ).finish()
    return raw_df.groupBy("source_name", "entity_type").agg(
        F.count("*").alias("entities")
    )


def ask(
    spark: SparkSession,
    data_dir: str,
    question: str,
    as_of: datetime | None = None,
    account_id: str = UNASSIGNED_ACCOUNT,
) -> DataFrame:
    """Answer a question about an account's sales with a reply, the underlying SQL and a chart."""
    metadata = {
        "message_id": "1",
        "conversation_id": "1",
        "role": "user",
        "created_at": as_of or datetime.now(UTC),
    }
    columns = {
        name: F.lit(value)
        for name, value in {**metadata, "account_id": account_id}.items()
    }
    message_df = values_to_df(spark, "content", [question]).withColumns(columns)
    return (
        answer_messages(message_df, data_dir)
        .orderBy("page")
        .select("reply", "sql", "chart")
    )


COMMANDS = {
    command.__name__: command
    for command in (
        import_catalog,
        import_menu,
        archive_exports,
        extract_folder,
        watch_folder,
        read_live_table,
        ask,
    )
}
