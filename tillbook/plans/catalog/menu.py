"""Extract item details from the channels' orders and from Square's menu export."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    alias_columns,
    null_to_empty,
    null_to_zero,
    evaluate_once,
)
from tillbook.functions.json_values import parse_json_object
from tillbook.functions.menu_text import clean_item_name, variation_suffix
from tillbook.model import CATALOG_COMMENT_KEY, ITEM_KEY, SOURCES
from tillbook.operators.merging import earliest_per_key, latest_per_key, join_aggregate
from tillbook.operators.rows import with_parsed_columns
from tillbook.sources.channels import dispatch_by_channel, square
from tillbook.sources.channels.layout import Channel

MENU_SOURCE = square.CHANNEL.name


def get_curated_entries(item_catalog: DataFrame) -> DataFrame:
    """Return the catalog entries, excluding curator comment rows."""
    return item_catalog.filter(F.col("item_id") != CATALOG_COMMENT_KEY)


@cache
def _item_references_in_file() -> Column:
    def extract_references(channel: Channel) -> Column:
        orders = parse_json_object("body", {"orders": [channel.mentions.shape]})[
            "orders"
        ]
        return F.flatten(
            F.filter(
                F.transform(orders, channel.mentions.convert),
                lambda references: references.isNotNull(),
            )
        )

    return dispatch_by_channel(extract_references)


def extract_sold_items(feed_files: DataFrame) -> DataFrame:
    """Return each item id ordered in the export files, with its first-seen name and category and its ``occurrences``."""
    item_references = (
        with_parsed_columns(
            feed_files.filter(F.col("source_name").isin(*SOURCES)),
            mentions=_item_references_in_file(),
        )
        .select(
            "source_name",
            "arrived_at",
            "file_id",
            F.posexplode("mentions").alias("position", "mention"),
        )
        .select("source_name", "arrived_at", "file_id", "position", "mention.*")
        .filter(F.col("item_id").isNotNull())
    )
    first_seen = earliest_per_key(
        item_references,
        ITEM_KEY,
        ["arrived_at", "file_id", "position"],
        F.count("*").alias("occurrences"),
    )
    return first_seen.select(*ITEM_KEY, "raw_name", "raw_category", "occurrences")


def _latest_variations(menu_export: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest record for each variation in the menu export, with its price and the given columns."""
    variations = (
        menu_export.filter(F.col("type") == "ITEM")
        .select(
            "object_no",
            "item_data.name",
            "item_data.category_id",
            F.posexplode("item_data.variations").alias("position", "variation"),
        )
        .select(
            "object_no",
            "position",
            *alias_columns(
                item_id=F.col("variation.id"),
                price=null_to_zero("variation.item_variation_data.price_money.amount"),
            ),
            *alias_columns(**columns),
        )
        .filter(F.col("item_id").isNotNull())
    )
    latest = latest_per_key(variations, ["item_id"], ["object_no", "position"])
    return latest.select(
        F.lit(MENU_SOURCE).alias("source_name"), "item_id", "price", *columns
    )


def build_price_list(menu_export: DataFrame) -> DataFrame:
    """Return the ``price`` in cents of each item id in the menu export."""
    return _latest_variations(menu_export)


def extract_menu_items(menu_export: DataFrame) -> DataFrame:
    """Return the price list with each variation's cleaned full ``item_name`` and its parent item's ``raw_category``."""
    variations = _latest_variations(
        menu_export,
        base=F.col("name"),
        size=F.col("variation.item_variation_data.name"),
        category_id=F.col("category_id"),
    )
    categories = menu_export.filter(F.col("type") == "CATEGORY").select(
        "object_no",
        F.col("id").alias("category_id"),
        F.col("category_data.name").alias("raw_category"),
    )
    full_name = evaluate_once(
        clean_item_name("base"),
        lambda base: F.concat(base, variation_suffix(F.col("size"), base)),
    )
    return join_aggregate(
        variations,
        latest_per_key(categories, ["category_id"], ["object_no"]),
        ["category_id"],
        "left",
    ).select(
        *ITEM_KEY,
        full_name.alias("item_name"),
        null_to_empty("raw_category").alias("raw_category"),
        "price",
    )


def get_source_item_details(feed_files: DataFrame, menu_export: DataFrame) -> DataFrame:
    """Return one row per item id that was ``sold`` or is in the menu export, with its channel's name and category for it.

    Square's orders contain only ids, so its ``item_name`` and ``raw_category`` come from the menu
    export and are null for ids missing from the export.
    """
    is_menu_source = F.col("source_name") == MENU_SOURCE
    menu_items = extract_menu_items(menu_export).withColumnRenamed(
        "raw_category", "menu_category"
    )
    return (
        extract_sold_items(feed_files)
        .join(menu_items, ITEM_KEY, "full")
        .select(
            *ITEM_KEY,
            *alias_columns(
                sold=F.col("occurrences").isNotNull(),
                item_name=F.when(is_menu_source, F.col("item_name")).otherwise(
                    clean_item_name("raw_name")
                ),
                raw_category=F.when(is_menu_source, F.col("menu_category")).otherwise(
                    F.col("raw_category")
                ),
            ),
        )
    )
