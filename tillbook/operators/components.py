"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import make_struct
from tillbook.operators.merging import earliest_per_key
from tillbook.sources.folders import checkpoint


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest seeded hash among itself and its neighbours.

    Odd seeds exclude the node itself, so all leaves of a star select its centre and merge in one iteration.
    """
    a, b = (
        make_struct(draw=F.xxhash64(F.lit(seed), endpoint), component=F.col(endpoint))
        for endpoint in ("a", "b")
    )
    to_a, to_b = (b, a) if seed % 2 else (F.least(a, b), F.least(a, b))
    candidates_df = edges_df.select(
        F.inline(
            F.array(
                make_struct(node=F.col("a"), offer=to_a),
                make_struct(node=F.col("b"), offer=to_b),
            )
        )
    )
    return earliest_per_key(
        candidates_df.select("node", "offer.*"), ["node"], ["draw", "component"]
    ).drop("draw")


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges_df = edges_df.join(
            leaders_df.toDF(endpoint, f"leader_{endpoint}"), endpoint
        )
    leader_cols = "leader_a", "leader_b"
    return (
        edges_df.filter(F.col("leader_a") != F.col("leader_b"))
        .select(F.least(*leader_cols).alias("a"), F.greatest(*leader_cols).alias("b"))
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by one of its nodes.

    Each iteration merges every node into its leader, shrinking the graph by a constant fraction on
    average. Even a long chain converges in a logarithmic number of iterations, and high-degree
    nodes are partially aggregated before each shuffle.
    """
    edges_df = checkpoint(edges_df.select("a", "b"))
    leader_mappings = []
    for seed in count():
        leader_mappings.append(checkpoint(_select_leaders(edges_df, seed)))
        edges_df = checkpoint(_contract_edges(edges_df, leader_mappings[-1]))
        if edges_df.isEmpty():
            break
    labels_df = leader_mappings.pop()
    for leaders_df in reversed(leader_mappings):
        labels_df = leaders_df.join(
            labels_df.toDF("component", "merged_into"), "component", "left"
        ).select("node", F.ifnull("merged_into", "component").alias("component"))
    return labels_df
