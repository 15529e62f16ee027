"""Exact similarity self-join for strings within an edit distance of two.

When the shorter string of a matching pair is split into segments, the edits affect at most two of
them and the others appear unchanged in the second string. Each string therefore gets a blocking key
for every way of masking two segments, and only strings that share a bucket are compared. The number
of keys per string is fixed, regardless of its length.

Strings such as "<anything> chicken burger" still produce skewed buckets. Within a bucket, however,
both edits lie in the masked segments, which is the same problem on shorter strings. Oversized buckets
are split recursively until they are small or their strings are true matches, so no pair is missed
and large buckets of non-matching strings are never compared pairwise.
"""

from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import alias_columns
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import union_all
from tillbook.sources.folders import checkpoint

MAX_DISTANCE = 2
SEGMENTS = 5
BUCKET_LIMIT = 64


def _segment_masks(length_diff: int) -> list[tuple[int, int, int, int]]:
    """Return the segment pairs to mask and each segment's length change, for a string ``length_diff`` longer.

    Two edits within one segment are covered by also masking an adjacent segment. For adjacent
    segments, it doesn't matter which one changed length.
    """
    deltas = [
        (first, length_diff - first)
        for first in (0, 1, -1)
        if abs(length_diff - first) <= 1
    ]
    pairs = combinations(range(SEGMENTS), 2)
    return [
        (i, j, *delta)
        for i, j in pairs
        for delta in (deltas[:1] if j == i + 1 else deltas)
    ]


def _segment_masks_by_length_diff() -> Column:
    arrays = (
        f"array({', '.join(f'struct{mask}' for mask in _segment_masks(length_diff))})"
        for length_diff in range(MAX_DISTANCE + 1)
    )
    return F.expr(f"array({', '.join(arrays)})")


def _split_buckets(filed: DataFrame) -> DataFrame:
    """Assign each row to its sub-buckets, with the masked segments as its new ``rest``.

    Segment boundaries are based on the length of the pair's shorter string, which is ``growth`` less
    than this row's. Rows where ``growth`` is zero represent that shorter string.
    """
    base_length = F.length("rest") - F.col("growth")

    def segment_start(segment: Column) -> Column:
        return F.floor(base_length * segment / SEGMENTS).cast("int")

    def slice_rest(start: Column, end: Column) -> Column:
        return F.substr("rest", start + 1, end - start)

    i = F.col("i")
    j = F.col("j")
    first_delta = F.col("first_grew")
    with_masks = filed.select(
        "*",
        F.inline(_segment_masks_by_length_diff()[F.col("growth")]).alias(
            "i", "j", "first_grew", "second_grew"
        ),
    )
    mask_bounds = {
        "a": segment_start(i),
        "b": segment_start(i + 1) + first_delta,
        "c": segment_start(j) + first_delta,
        "d": segment_start(j + 1) + F.col("growth"),
    }
    a, b, c, d = map(F.col, mask_bounds)
    unmasked_parts = (
        slice_rest(F.lit(0), a),
        slice_rest(b, c),
        slice_rest(d, F.length("rest")),
    )
    return (
        with_masks.withColumns(mask_bounds)
        .filter((a <= b) & (c <= d))
        .select(
            "text",
            "growth",
            *alias_columns(
                bucket=F.xxhash64("bucket", base_length, i, j, *unmasked_parts),
                rest=F.concat(slice_rest(a, b), slice_rest(c, d)),
                anchor=F.col("anchor") & (first_delta == 0),
            ),
        )
    )


def _compare_within_buckets(filed: DataFrame) -> DataFrame:
    anchors = filed.filter("anchor").select("bucket", F.col("text").alias("a"))
    candidates = filed.select("bucket", "growth", F.col("text").alias("b"))
    # Force a sort-merge join: Spark's size estimates ignore the number of keys per string, so a broadcast is unsafe.
    return (
        candidates.join(anchors.hint("merge"), "bucket")
        .filter((F.col("growth") > 0) | (F.col("a") < F.col("b")))
        .select("a", "b", F.levenshtein("a", "b", MAX_DISTANCE).alias("distance"))
        .filter(F.col("distance") > 0)
    )


def _compare_with_leaders(filed: DataFrame) -> DataFrame:
    """Return enough pairs to form the same connected components as ``_compare_within_buckets``.

    Only valid for buckets whose anchors differ in at most two characters. These anchors all match each other, so
    pairing a string with any one of them is sufficient. Whether a string matches an anchor depends only on which of
    the two characters they share. The smallest anchor is therefore chosen as the leader for each combination of
    neither, either or both characters, and each string is joined on the combinations found in its own ``rest``.
    """

    def explode_char_combinations(first: Column, second: Column) -> Column:
        char_options = [
            F.array_union(characters, F.array(F.lit("")))
            for characters in (first, second)
        ]
        return F.explode(
            F.flatten(
                F.transform(
                    char_options[0],
                    lambda a: F.transform(char_options[1], lambda b: F.array(a, b)),
                )
            )
        )

    anchor_key = explode_char_combinations(
        *(F.array(F.substring("rest", position, 1)) for position in (1, 2))
    ).alias("choice")
    anchors = filed.filter("anchor").select("bucket", "text", anchor_key)
    leaders = anchors.groupBy("bucket", "choice").agg(F.min("text").alias("a"))
    candidates = filed.select(
        "bucket",
        F.col("text").alias("b"),
        explode_char_combinations(*[F.split("rest", "")] * 2).alias("choice"),
    )
    pairs = join_aggregate(candidates, leaders, ["bucket", "choice"])
    return pairs.select(
        "a", "b", F.levenshtein("a", "b", MAX_DISTANCE).alias("distance")
    ).filter("distance > 0")


def _similarity_join(
    df: DataFrame,
    column: str,
    bucket_limit: int,
    compare_dense: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compare small buckets pairwise, split oversized ones, and pass unsplittable ones to ``compare_dense``."""
    pending = (
        df.select(
            F.col(column).alias("text"),
            F.explode(F.lit(list(range(MAX_DISTANCE + 1)))).alias("growth"),
        )
        .filter(F.length("text") >= F.col("growth"))
        .withColumns(
            {"bucket": F.lit(0), "rest": F.col("text"), "anchor": F.col("growth") == 0}
        )
    )
    pair_dfs = []
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while True:
        bucketed = _split_buckets(checkpoint(pending.repartition(num_partitions)))
        bucket_stats = alias_columns(
            anchors=F.count("*"), splits=F.max(F.length("rest")) > MAX_DISTANCE
        )
        oversized = checkpoint(
            bucketed.filter("anchor")
            .groupBy("bucket")
            .agg(*bucket_stats)
            .filter(F.col("anchors") > bucket_limit)
        )
        if oversized.isEmpty():
            return union_all([*pair_dfs, _compare_within_buckets(bucketed)]).distinct()
        pair_dfs.append(
            _compare_within_buckets(bucketed.join(oversized, "bucket", "left_anti"))
        )
        if not oversized.filter("NOT splits").isEmpty():
            pair_dfs.append(
                compare_dense(
                    bucketed.join(oversized.filter("NOT splits"), "bucket", "left_semi")
                )
            )
        pending = bucketed.join(oversized.filter("splits"), "bucket", "left_semi")


def find_similar_pairs(
    df: DataFrame, column: str, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return each pair of strings at Levenshtein distance 1 or 2 once, as ``a``, ``b`` and ``distance``.

    Expects distinct strings in ``column``. ``bucket_limit`` controls when a bucket is split and doesn't affect the result.
    """
    return _similarity_join(df, column, bucket_limit, _compare_within_buckets)


def find_connecting_pairs(
    df: DataFrame, column: str, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return a subset of ``find_similar_pairs`` that has the same connected components and is linear in the input size."""
    return _similarity_join(df, column, bucket_limit, _compare_with_leaders)
