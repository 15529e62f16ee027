"""Generate a catalog from the channels' raw item names and categories, and merge it with the curated catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import first_matching_label, alias_columns, null_to_empty
from tillbook.functions.menu_text import clean_category, clean_item_name
from tillbook.model import ITEM_KEY, SOURCES, UNKNOWN_CATEGORY
from tillbook.operators.filling import zero_fill_with_total
from tillbook.plans.catalog import menu
from tillbook.plans.documents import all_versions, parse_document_parts
from tillbook.session import run_concurrently
from tillbook.sources.catalog_files import read_catalog, write_catalog
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse, read_table


def first_seen_menu_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-seen name and category of each item id sold through DoorDash or Toast."""
    return menu.extract_sold_items(
        read_table(spark, data_dir, "feed_files").filter(
            F.col("source_name") != menu.MENU_SOURCE
        )
    )


def clean_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct item name in the menu export with its cleaned form."""
    names = read_table(spark, data_dir, "square_catalog").select(
        F.col("item_data.name").alias("raw_name")
    )
    return (
        names.filter(F.col("raw_name").isNotNull())
        .distinct()
        .withColumn("clean_name", clean_item_name("raw_name"))
    )


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw category label per source with its cleaned form and usage count."""
    raw_data = read_table(spark, data_dir, "raw_data").filter(
        F.col("source_name") != menu.MENU_SOURCE
    )
    order_categories = parse_document_parts(
        all_versions(raw_data, "order"), "mentions"
    ).select("source_name", F.explode("mentions.raw_category").alias("raw_category"))
    menu_categories = (
        read_table(spark, data_dir, "square_catalog")
        .filter(F.col("type") == "CATEGORY")
        .select(F.lit(menu.MENU_SOURCE), null_to_empty("category_data.name"))
    )
    category_counts = (
        order_categories.union(menu_categories)
        .groupBy("source_name", "raw_category")
        .agg(F.count("*").alias("uses"))
    )
    return category_counts.select(
        "source_name",
        "raw_category",
        clean_category("raw_category").alias("category"),
        "uses",
    )


def square_variations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full name, category and price of each variation in Square's menu export."""
    items = menu.extract_menu_items(read_table(spark, data_dir, "square_catalog"))
    return items.select(
        F.col("item_id").alias("variation_id"), "item_name", "raw_category", "price"
    )


def generate_catalog(feed_files: DataFrame, menu_export: DataFrame) -> DataFrame:
    """Build ``item_catalog`` rows with a cleaned name and category for every sold item id that has source details."""
    sold_items = menu.get_source_item_details(feed_files, menu_export).filter(
        F.col("sold") & F.col("raw_category").isNotNull()
    )
    return sold_items.select(
        *ITEM_KEY,
        *alias_columns(
            name=F.col("item_name"), category=clean_category("raw_category")
        ),
    )


def merge_catalogs(curated: DataFrame, generated: DataFrame) -> DataFrame:
    """Full outer join the catalogs and add each entry's ``origin``. Non-null curated values take precedence per field."""
    catalogs = [
        catalog.select(*ITEM_KEY, F.struct("name", "category").alias(side))
        for side, catalog in (("curated", curated), ("generated", generated))
    ]
    origin = first_matching_label(
        {"curated": F.col("generated").isNull(), "generated": F.col("curated").isNull()}
    )
    return (
        catalogs[0]
        .join(catalogs[1], ITEM_KEY, "full")
        .select(
            *ITEM_KEY,
            F.coalesce("curated.name", "generated.name", F.lit("")).alias("name"),
            F.coalesce(
                "curated.category", "generated.category", F.lit(UNKNOWN_CATEGORY)
            ).alias("category"),
            origin.otherwise("both").alias("origin"),
        )
    )


def _generate_from_warehouse(warehouse: Warehouse) -> DataFrame:
    return checkpoint(
        generate_catalog(warehouse.read("feed_files"), warehouse.read("square_catalog"))
    )


def _save_catalog(warehouse: Warehouse, table_name: str, catalog: DataFrame) -> str:
    return (
        warehouse.table(table_name)
        .write_files(lambda path: write_catalog(catalog, path))
        .path
    )


def build_item_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate the catalog from the export files.

    The catalog is saved as nested JSON under ``generated_catalog`` and never overwrites the curated one.
    Per-source and total item counts are written to the ``generated_catalog_counts`` table.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    catalog = _generate_from_warehouse(warehouse)
    counts = zero_fill_with_total(
        catalog.groupBy("source_name").agg(F.count("*").alias("items")),
        "source_name",
        SOURCES,
    )
    run_concurrently(
        spark,
        lambda: _save_catalog(warehouse, "generated_catalog", catalog),
        lambda: warehouse.replace("generated_catalog_counts", counts),
    )
    return catalog.withColumnRenamed("name", "item_name")


def promote_item_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    curated_path: str | None = None,
    generated_path: str | None = None,
) -> DataFrame:
    """Merge the curated and generated catalog files and save the result under ``promoted_catalog``.

    If a path is omitted, that catalog is first exported from the warehouse tables, so that the
    output directory holds the inputs of the promotion in the format that curators edit.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    paths = run_concurrently(
        spark,
        lambda: curated_path
        or _save_catalog(warehouse, "curated_catalog", warehouse.read("item_catalog")),
        lambda: generated_path
        or _save_catalog(
            warehouse, "generated_catalog", _generate_from_warehouse(warehouse)
        ),
    )
    promoted = checkpoint(
        merge_catalogs(*(read_catalog(spark, path) for path in paths))
    )
    _save_catalog(warehouse, "promoted_catalog", promoted)
    return promoted.withColumnRenamed("name", "item_name")
