"""Fuzzy-match item names to identify the same product across channels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.model import ITEM_KEY
from tillbook.operators.components import connected_components
from tillbook.operators.merging import earliest_per_key, join_aggregate
from tillbook.operators.similarity import find_connecting_pairs, find_similar_pairs
from tillbook.plans.catalog.menu import get_curated_entries
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import read_table


def _read_normalized_names(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = get_curated_entries(read_table(spark, data_dir, "item_catalog"))
    return entries.select(*ITEM_KEY, F.lower(F.trim("name")).alias("name")).filter(
        F.col("name") != ""
    )


def similar_item_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of lowercased catalog names from different sources with an edit distance of at most two."""
    names_by_source = (
        _read_normalized_names(spark, data_dir).select("source_name", "name").distinct()
    )
    names = names_by_source.select("name").distinct()
    symmetric_pairs = F.array(
        F.struct(F.col("a").alias("name_a"), F.col("b").alias("name_b")),
        F.struct(F.col("b").alias("name_a"), F.col("a").alias("name_b")),
    )
    exact_matches = names.select("name", "name", F.lit(0))
    pairs = (
        find_similar_pairs(names, "name")
        .select(F.inline(symmetric_pairs), "distance")
        .union(exact_matches)
    )
    for side in ("a", "b"):
        pairs = join_aggregate(
            pairs,
            names_by_source.toDF(f"source_{side}", f"name_{side}"),
            [f"name_{side}"],
        )
    cross_source_pairs = pairs.filter(F.col("source_a") < F.col("source_b"))
    return cross_source_pairs.select(
        "source_a", "name_a", "source_b", "name_b", "distance"
    )


def product_match_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog entries into connected components of similar names, each labelled with its most frequent name.

    The graph is built over distinct names, so a name that many entries share is a single node.
    """
    entries = _read_normalized_names(spark, data_dir)
    components = connected_components(
        find_connecting_pairs(entries.select("name").distinct(), "name")
    )
    clustered_entries = checkpoint(
        join_aggregate(
            entries, components.withColumnRenamed("node", "name"), ["name"], "left"
        ).withColumn("component", F.ifnull("component", "name"))
    )
    name_counts = clustered_entries.groupBy("component", "name").agg(
        (-F.count("*")).alias("minus_entries")
    )
    products = (
        earliest_per_key(
            name_counts,
            ["component"],
            ["minus_entries", "name"],
            (-F.sum("minus_entries")).alias("group_size"),
        )
        .join(
            clustered_entries.groupBy("component").agg(
                F.count_distinct("source_name").alias("source_count")
            ),
            "component",
        )
        .select(
            "component",
            F.col("name").alias("product_name"),
            "group_size",
            "source_count",
        )
    )
    return join_aggregate(clustered_entries, products, ["component"]).select(
        *ITEM_KEY, "product_name", "group_size", "source_count"
    )
