"""Find near-duplicate documents as pairs or connected components.

Each document is represented by its set of word shingles. Text is split on ASCII whitespace, and only A-Z is
lowercased. Text shorter than one shingle becomes a single shingle. Null or blank text has an empty set and matches
nothing, including other empty sets. Rows with a null id are dropped, and the rest are deduplicated by id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import select_id_and_bytes, deduplicate_by_id, split_by_ids
from tillbook.llm.jaccard.families import (
    cluster_by_pivot,
    chunk_clusters,
    verified_links,
)
from tillbook.llm.jaccard.index import find_candidate_cluster_pairs
from tillbook.llm.jaccard.sets import (
    Similarity,
    find_candidate_sets,
    build_prefix_index,
    assign_set_ids,
)
from tillbook.operators.components import connected_components
from tillbook.operators.merging import join_aggregate
from tillbook.sources.folders import Stage, scratch, stage


def _similarity_join(
    docs: DataFrame, similarity: Similarity, step: Stage, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and similarity edges: all if ``every_link``, else enough for connectivity."""
    texts = select_id_and_bytes(docs)
    membership = assign_set_ids(texts, similarity, step)
    sets = find_candidate_sets(texts, membership, similarity, step)
    entries = build_prefix_index(sets, similarity, step)
    members = cluster_by_pivot(entries, sets, similarity, step)
    candidates = find_candidate_cluster_pairs(entries, members, similarity, step)
    self_join_clusters = members.filter(F.lit(every_link) | ~F.col("linked")).select(
        "family"
    )
    members_to_verify, _ = split_by_ids(
        members,
        self_join_clusters.union(candidates.select(F.explode(F.array("*")))),
        "family",
    )
    edges = verified_links(
        candidates,
        step(chunk_clusters(members_to_verify, sets)),
        similarity,
        every_link,
    )
    pivot_edges = members.filter(
        F.col("linked") & (F.col("set_id") != F.col("family"))
    ).select("set_id", "family")
    return membership, (
        edges if every_link else edges.select("a", "b").union(pivot_edges)
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return the document-to-set mapping and all pairs of distinct shingle sets that meet the similarity threshold.

    The first DataFrame has ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with an identical set). The
    second has set ids ``a`` < ``b`` and their ``jaccard``; it grows quadratically with near-duplicate group size.
    """
    with scratch(docs.sparkSession) as step:
        membership, edges = _similarity_join(
            deduplicate_by_id(docs), similarity, step, every_link=True
        )
        return stage(membership), stage(edges)


def _find_duplicate_groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    with scratch(docs.sparkSession) as step:
        membership, edges = _similarity_join(docs, similarity, step, every_link=False)
        components = step(connected_components(step(edges)))
        min_ids = components.groupBy("component").agg(F.min("node").alias("smallest"))
        set_components = join_aggregate(
            components, min_ids, ["component"]
        ).withColumnRenamed("node", "set_id")
        component_id = F.ifnull("smallest", "set_id").alias("component_id")
        return stage(
            membership.join(set_components, "set_id", "left").select(
                "doc_id", "n_shingles", component_id
            )
        )


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component) per document.

    Sets that match the same pivot are not compared with each other, so the cost of a large near-duplicate group
    is linear in its size.
    """
    return _find_duplicate_groups(deduplicate_by_id(docs), similarity)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns."""
    docs = deduplicate_by_id(docs)
    _, deduplicated_docs = split_by_ids(
        docs,
        _find_duplicate_groups(docs, similarity).filter(
            F.col("doc_id") != F.col("component_id")
        ),
    )
    return deduplicated_docs
