"""JSON file I/O for the manually curated item catalog and Square's menu export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import make_struct
from tillbook.functions.json_values import parse_json_map, parse_json_object
from tillbook.model import CATALOG_COMMENT_KEY, ITEM_KEY, TABLE_SCHEMAS
from tillbook.operators.merging import latest_per_key
from tillbook.operators.rows import with_parsed_columns

ENTRIES_PER_FILE = 20_000


def _read_documents(spark: SparkSession, path: str, parse_expr: Column) -> DataFrame:
    """Parse each file's text (column ``value``). Fail on malformed files, as skipping them would lose entries."""
    files = spark.read.text(path, wholetext=True).select(
        "value", F.col("_metadata.file_path").alias("file")
    )
    parse_error = F.raise_error(
        F.concat("file", F.lit(" is not a complete JSON object"))
    )
    return with_parsed_columns(files, document=F.ifnull(parse_expr, parse_error)).drop(
        "value"
    )


def write_catalog(
    catalog: DataFrame, path: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write ``item_catalog`` rows as ``{source: {item id: {name, category}}}`` to a new directory.

    Entries are sharded across files by a hash of the item ID; each file is a JSON document of that form.
    The write fails if the path already exists, so a curated catalog is never overwritten.
    """
    shard = F.pmod(
        F.xxhash64("item_id"), F.lit(catalog.count() // entries_per_file + 1)
    )
    entry = F.struct(
        "item_id", make_struct(name=F.col("name"), category=F.col("category"))
    )
    items = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    documents = catalog.groupBy("source_name", shard).agg(
        F.to_json(
            F.create_map("source_name", items),
            {"pretty": "true", "ignoreNullFields": "false"},
        ).alias("value")
    )
    documents.select("value").write.option("maxRecordsPerFile", 1).text(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a nested catalog file, or a directory of them, as ``item_catalog`` rows, skipping comment entries."""
    items = (
        _read_documents(
            spark,
            path,
            parse_json_map("value", "map<string,struct<name:string,category:string>>"),
        )
        .select("file", F.explode("document").alias("source_name", "items"))
        .select("file", "source_name", F.explode("items").alias("item_id", "entry"))
        .filter(F.col("item_id") != CATALOG_COMMENT_KEY)
    )
    return latest_per_key(items, ITEM_KEY, ["file"]).select(
        "item_id", "source_name", "entry.name", "entry.category"
    )


def read_menu_export(spark: SparkSession, path: str) -> DataFrame:
    """Read Square's menu export, a file with an ``objects`` array, as ``square_catalog`` rows."""
    schema = {
        name: dtype
        for name, dtype in TABLE_SCHEMAS["square_catalog"].items()
        if name != "object_no"
    }
    export = _read_documents(
        spark, path, parse_json_object("value", {"objects": [schema]})
    )
    exploded = export.select(
        F.posexplode("document.objects").alias("position", "object")
    )
    return exploded.select(
        (F.col("position") + 1).cast("bigint").alias("object_no"), "object.*"
    )
