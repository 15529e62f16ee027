"""Deduplication by key, skew-tolerant lookup joins, and updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    # Keys are listed from low to high cardinality, but this sort-based aggregate is fastest in the reverse order.
    selected_df = df.groupBy(*reversed(keys)).agg(
        agg_func(F.struct(*order_by, *value_cols)).alias("_picked"), *aggregates
    )
    return selected_df.select(*keys, "_picked.*", *selected_df.columns[len(keys) + 1 :])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key according to ``order_by``, plus aggregates over all rows with that key.

    Partial aggregation runs before the shuffle, so each task emits one row per key regardless of
    how many versions the key has.
    """
    return _select_row_per_key(F.max, df, keys, order_by, aggregates)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Like ``latest_per_key``, but return the first row according to ``order_by``."""
    return _select_row_per_key(F.min, df, keys, order_by, aggregates)


def join_aggregate(
    facts_df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed fact table to a DataFrame that was just aggregated by the join keys.

    Spark broadcasts ``agg_df`` if it is below the session's broadcast threshold. Otherwise,
    adaptive query execution splits skewed partitions, but only when both sides come directly from
    a shuffle. ``greatest(key, key)`` prevents Spark from reusing the aggregate's partitioning,
    which would send every row of a hot key to one task.
    """
    return facts_df.join(
        agg_df.withColumns({key: F.greatest(key, key) for key in keys}), list(keys), how
    )


def update(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    only_same: str | None = None,
) -> DataFrame:
    """Apply updates to the target rows and add an ``action`` column of 'updated' or 'kept'.

    ``updates_df`` must have one row per key. Its values, including nulls, overwrite those of every
    matching target row; other columns are unchanged. Upserts append their inserts to this left join
    because Spark can neither broadcast a full outer join nor split its skewed partitions.
    ``only_same`` names an additional column that must match for an update to apply. It is not a
    join key, so updates on the same keys share one shuffle.
    """
    update_cols = [name for name in updates_df.columns if name not in keys]
    condition = f"_new.{only_same} = {only_same}" if only_same else "_new IS NOT NULL"
    exprs = (
        (
            f"IF({condition}, _new.{name}, {name}) AS {name}"
            if name in update_cols
            else name
        )
        for name in target_df.columns
    )
    joined_df = target_df.join(
        updates_df.select(*keys, F.struct(*update_cols).alias("_new")),
        list(keys),
        "left",
    )
    return joined_df.selectExpr(*exprs, f"IF({condition}, 'updated', 'kept') AS action")
