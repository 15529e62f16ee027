"""Exact Jaccard similarity join on word shingles, using set-relation skipping (Wang et al., VLDB 2017).

``sets`` builds the distinct shingle sets and their rarest-first prefixes. ``families`` clusters highly similar sets,
stores them as deltas from a pivot and derives their overlaps from the pivot's. ``index`` scans the posting lists,
using a positional filter to skip the rest of a block. ``join`` combines these stages.
"""

from tillbook.llm.jaccard.join import (
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from tillbook.llm.jaccard.sets import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "similar_groups", "similar_pairs"]
