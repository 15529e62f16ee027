from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    text_of,
)
from tests.support import to_dicts
from tillbook.llm.shards import (
    best_fit_decreasing,
    load_shard,
    read_segments,
    write_shards,
)


@given(st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_decreasing_matches_linear_search(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= 16]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    sequences = best_fit_decreasing(lengths, 16)
    assert sorted(index for sequence in sequences for index in sequence) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[index] for index in sequence) for sequence in sequences
    ) == sorted(bin_loads)


def test_shards_round_trip_all_documents(spark, tmp_path, vocabulary, plain_ids):
    extra_docs = {
        doc_id * 500: text_of(random_words(doc_id, doc_id % 70))
        for doc_id in range(1, 200)
    }
    output_dir = str(tmp_path / "training set")
    docs_df = create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_docs.items()])
    manifest = to_dicts(
        write_shards(docs_df, output_dir, vocabulary, capacity=256, block_bytes=10_000)
    )
    actual = defaultdict(list)
    for segment in to_dicts(
        read_segments(spark, output_dir).orderBy("doc_id", "start")
    ):
        assert segment["start"] == len(actual[segment["doc_id"]])
        assert segment["start"] % 256 == 0
        actual[segment["doc_id"]] += np.frombuffer(segment["ids"], "<u4").tolist()
    assert actual == {
        doc_id: plain_ids(text)
        for doc_id, text in (EDGE_CASE_DOCUMENTS | extra_docs).items()
    }
    assert len(manifest) > 3
    assert sum(shard["n_tokens"] for shard in manifest) > 0.97 * 256 * sum(
        shard["n_sequences"] for shard in manifest
    )


def test_shard_has_token_matrix_segment_bounds_and_position_ids(
    spark, tmp_path, vocabulary, plain_ids
):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "a a a"), (3, "a a")])
    (manifest_entry,) = to_dicts(
        write_shards(docs_df, str(tmp_path), vocabulary, capacity=6)
    )
    shard, (a_id, eos_id) = load_shard(
        (tmp_path / "shards" / manifest_entry["file"]).read_bytes()
    ), plain_ids("a")
    assert shard.ids.tolist() == [
        [a_id, a_id, a_id, eos_id, a_id, eos_id],
        [a_id, a_id, eos_id, 0, 0, 0],
    ]
    assert shard.doc_ids.tolist() == [2, 1, 3]
    assert [shard.segment_bounds(row).tolist() for row in (0, 1)] == [[0, 4, 6], [0, 3]]
    assert [shard.position_ids(row).tolist() for row in (0, 1)] == [
        [0, 1, 2, 3, 0, 1],
        [0, 1, 2, 0, 1, 2],
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs_df, str(tmp_path), vocabulary)


def test_empty_input(spark, tmp_path, vocabulary):
    assert write_shards(
        create_documents_df(spark, []), str(tmp_path), vocabulary
    ).isEmpty()
    assert read_segments(spark, str(tmp_path)).isEmpty()
