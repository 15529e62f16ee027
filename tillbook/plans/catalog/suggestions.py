"""Predict item categories from the words in curated item names."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns, make_struct
from tillbook.model import ITEM_KEY, UNKNOWN_CATEGORY
from tillbook.operators.merging import join_aggregate
from tillbook.operators.ranking import top_per_group
from tillbook.operators.rows import repartition_if_small
from tillbook.plans.catalog.menu import get_curated_entries
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse

_WORD_KEY = ["source_name", "word"]
_BIAS_TOKEN = ""
_VOTE_WEIGHT_EXPONENT = 3


def _tokenize_entries(item_catalog: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower("name"), F.lit(r"(?U)\w+"), 0)
    label = F.when(~F.col("category").isin("", UNKNOWN_CATEGORY), F.col("category"))
    return (
        get_curated_entries(item_catalog)
        .filter(F.col("name") != "")
        .select(
            *ITEM_KEY,
            label.alias("curated_category"),
            F.explode(F.array_distinct(F.array_append(words, _BIAS_TOKEN))).alias(
                "word"
            ),
        )
    )


def _build_word_model(entry_words: DataFrame) -> DataFrame:
    """For each word, count the labelled ``names`` that contain it and collect their top two labels in ``commonest``.

    Two are enough for leave-one-out: after excluding any one name, the most frequent label is still among them.
    """
    labelled = entry_words.filter(F.col("curated_category").isNotNull())
    label_counts = checkpoint(
        labelled.groupBy(*_WORD_KEY, F.col("curated_category").alias("label")).count()
    )
    top_labels = (
        top_per_group(
            label_counts, _WORD_KEY, [F.desc("count"), F.desc("label")], 2, "place"
        )
        .groupBy(*_WORD_KEY)
        .agg(F.collect_list(F.struct("count", "label")).alias("commonest"))
    )
    return top_labels.join(
        label_counts.groupBy(*_WORD_KEY).agg(F.sum("count").alias("names")), _WORD_KEY
    )


def _leave_one_out_top_label(held_out_label: Column) -> Column:
    def get_adjusted_candidate(index: int) -> Column:
        candidate = F.get("commonest", index)
        held_out_count = candidate["label"].eqNullSafe(held_out_label).cast("int")
        return make_struct(
            count=candidate["count"] - held_out_count, label=candidate["label"]
        )

    return F.greatest(get_adjusted_candidate(0), get_adjusted_candidate(1))


def suggest_categories(item_catalog: DataFrame) -> DataFrame:
    """Suggest a category for every named entry, based on the labels of other entries from the same source.

    Each word in a name votes for the most frequent label among the other names that contain it, weighted
    by the share of those names with that label. Shares are raised to a power, so one discriminative word
    ("latte") outweighs several generic ones ("smoky"). A bias token added to every name provides the
    fallback when no other word is known. The entry's own label is excluded from every count used to score
    it, which makes each suggestion an exact leave-one-out prediction.
    """
    entry_columns = [*ITEM_KEY, "curated_category"]
    held_out_label = F.col("curated_category")
    support_count = F.col("choice.count")
    other_name_count = F.col("names") - held_out_label.isNotNull().cast("int")
    entry_words = _tokenize_entries(item_catalog)
    scores = (
        join_aggregate(entry_words, _build_word_model(entry_words), _WORD_KEY, "left")
        .withColumn("choice", _leave_one_out_top_label(held_out_label))
        .groupBy(*entry_columns, "choice.label")
        .agg(
            F.sum(
                F.when(
                    support_count > 0,
                    F.pow(
                        support_count / (other_name_count + 1), _VOTE_WEIGHT_EXPONENT
                    ),
                )
            ).alias("score")
        )
    )
    # Cast to single precision to discard floating-point noise that depends on summation order.
    best_candidate = F.max(
        F.when(F.col("score") > 0, F.struct(F.col("score").cast("float"), "label"))
    )
    return scores.groupBy(*entry_columns).agg(
        best_candidate["label"].alias("suggested_category"),
        (F.max("score") / F.sum("score")).alias("confidence"),
    )


def compute_label_agreement(suggestions: DataFrame) -> DataFrame:
    """Return the number of labelled entries per source and the share whose suggestion matches the curated label."""
    is_match = F.col("suggested_category").eqNullSafe(F.col("curated_category"))
    labelled = suggestions.filter(F.col("curated_category").isNotNull())
    return labelled.groupBy("source_name").agg(
        *alias_columns(labelled=F.count("*"), agreement=F.avg(is_match.cast("int")))
    )


def suggest_item_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest categories to help fix missing or suspect labels, and write held-out accuracy to ``category_agreement``."""
    warehouse = Warehouse(spark, output_dir, data_dir)
    suggestions = warehouse.replace(
        "category_suggestions",
        suggest_categories(repartition_if_small(warehouse.read("item_catalog"))),
    )
    warehouse.replace("category_agreement", compute_label_agreement(suggestions))
    return suggestions
