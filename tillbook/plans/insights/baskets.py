"""Market basket analysis of items that are frequently ordered together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import empty_df
from tillbook.plans.facts import read_sold_lines
from tillbook.sources.folders import checkpoint, stage

_ITEMSET_SCHEMA = {
    "item_names": "array<string>",
    "set_size": "int",
    "basket_count": "bigint",
    "support": "double",
}


def frequent_item_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    support_denominator: int = 500,
) -> DataFrame:
    """Find itemsets of size >= 2 in at least ``min_baskets`` completed orders, with support >= ``1 / support_denominator``.

    Items on too few order lines cannot be in a frequent itemset and are pruned before building baskets.
    This bounds basket size by the number of frequent items, regardless of order size, and parallel
    FP-growth never enumerates the item combinations within a basket.
    """
    order_items = stage(
        read_sold_lines(spark, data_dir)
        .filter(F.col("item_name") != "")
        .select("order_id", "item_name")
    )
    total_baskets = order_items.select("order_id").distinct().count()
    min_support_count = max(
        min_baskets, math.ceil(total_baskets / support_denominator), 1
    )
    if min_support_count > total_baskets:
        return empty_df(spark, _ITEMSET_SCHEMA)

    frequent_items = (
        order_items.groupBy("item_name")
        .count()
        .filter(F.col("count") >= min_support_count)
    )
    baskets = checkpoint(
        join_aggregate(order_items, frequent_items, ["item_name"], "left_semi")
        .groupBy("order_id")
        .agg(F.collect_set("item_name").alias("items"))
        .filter(F.size("items") > 1)
        .select("items")
    )
    filtered_basket_count = baskets.count()
    if min_support_count > filtered_basket_count:
        return empty_df(spark, _ITEMSET_SCHEMA)

    # FP-growth rounds minSupport * count up; subtract 0.5 so floating-point error cannot raise the threshold.
    model = FPGrowth(
        itemsCol="items", minSupport=(min_support_count - 0.5) / filtered_basket_count
    ).fit(baskets)
    return model.freqItemsets.filter(F.size("items") > 1).select(
        *alias_columns(
            item_names=F.sort_array("items"),
            set_size=F.size("items"),
            basket_count=F.col("freq"),
            support=F.col("freq") / total_baskets,
        )
    )
