from itertools import combinations, groupby, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_ROWS,
    create_documents_df,
    random_words,
    text_of,
)
from tests.support import assert_same_rows, to_dicts
from tillbook.llm import tokens
from tillbook.llm.packing import SplitPenalties, find_optimal_splits, pack_in_order
from tillbook.llm.tokens import Vocabulary

EDGE_CASE_TEXT = "It's  ΟΔΟΣ İ é ́x 's 12,5 €\x1c\x85😀 <|endoftext|>a\r\n\x0b\x00 \"Done.\" ... 漢字。"


def unpack_token_ids(chunks) -> list[int]:
    return np.frombuffer(b"".join(chunk["ids"] for chunk in chunks), "<u4").tolist()


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 30)), min_size=1, max_size=9)
)
def test_optimal_split_cost_matches_brute_force(segments):
    positions = np.cumsum([0, *(length for length, _ in segments)]).tolist()
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in segments)]))

    def compute_cost(splits):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else float("inf")
            for a, b in pairwise(splits)
        )

    interior_splits = (
        splits
        for count in range(len(segments))
        for splits in combinations(positions[1:-1], count)
    )
    optimal_splits = find_optimal_splits(positions, list(penalties.values()), 10)
    assert (optimal_splits[0], optimal_splits[-1]) == (0, positions[-1])
    assert compute_cost(optimal_splits) == min(
        compute_cost([0, *splits, positions[-1]]) for splits in interior_splits
    )


def test_sequences_contain_every_token_once_and_in_order(spark, vocabulary, plain_ids):
    extra_texts = {
        doc_id * 700: text_of(random_words(doc_id, doc_id % 90), ["end."] * 3)
        for doc_id in range(-40, 200)
    }
    extra_texts[7] = EDGE_CASE_TEXT
    texts = EDGE_CASE_DOCUMENTS | extra_texts
    docs = create_documents_df(spark, [*EDGE_CASE_ROWS, *extra_texts.items()])
    packed_df = pack_in_order(docs, vocabulary, capacity=300, block_bytes=9000)
    chunks = to_dicts(packed_df.orderBy("sequence_id", "offset"))
    chunks_by_doc = [
        (doc_id, list(doc_chunks))
        for doc_id, doc_chunks in groupby(chunks, lambda chunk: chunk["doc_id"])
    ]
    assert [doc_id for doc_id, _ in chunks_by_doc] == sorted(texts)
    for doc_id, doc_chunks in chunks_by_doc:
        assert unpack_token_ids(doc_chunks) == plain_ids(texts[doc_id])
        assert [0, *np.cumsum([chunk["length"] for chunk in doc_chunks])] == [
            *(chunk["start"] for chunk in doc_chunks),
            doc_chunks[0]["doc_tokens"],
        ]
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk["sequence_id"]):
        offsets, lengths = zip(
            *((chunk["offset"], chunk["length"]) for chunk in sequence_chunks)
        )
        assert offsets == (0, *np.cumsum(lengths)[:-1])
        assert sum(lengths) <= 300
    assert_same_rows(
        pack_in_order(docs.repartition(3), vocabulary, capacity=300, block_bytes=9000),
        packed_df,
    )


def test_splits_at_sentence_boundary_only_if_it_saves_enough_padding(spark, vocabulary):
    docs = create_documents_df(
        spark, [(1, "a a a a a"), (2, "a a. a a"), (3, "a a a a a")]
    )

    def get_layout(penalty):
        packed_df = pack_in_order(
            docs, vocabulary, 10, SplitPenalties(between_sentences=penalty)
        )
        return sorted(
            map(tuple, packed_df.select("sequence_id", "doc_id", "length").collect())
        )

    assert get_layout(9) == [(0, 1, 6), (0, 2, 3), (1, 2, 3), (1, 3, 6)]
    assert get_layout(11) == [(0, 1, 6), (1, 2, 6), (2, 3, 6)]


def test_whitespace_preserving_tokenizer_encodes_full_text(spark):
    byte_level_vocab = Vocabulary.load("byte_bpe_50k.json", end_id=50256)
    chunks = to_dicts(
        pack_in_order(
            create_documents_df(spark, [(1, EDGE_CASE_TEXT)]),
            byte_level_vocab,
            capacity=16,
        ).orderBy("start")
    )
    assert unpack_token_ids(chunks) == [
        *Tokenizer.from_str(byte_level_vocab.definition).encode(EDGE_CASE_TEXT).ids,
        50256,
    ]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_in_order(create_documents_df(spark, []), vocabulary).isEmpty()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from(f"{EDGE_CASE_TEXT} ,.'<sAÀÿß×")
            | st.characters(codec="utf-8")
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, plain_ids, texts):
    encoded = tokens._get_encoder(vocabulary).encode(
        [(0, text.encode()) for text in texts]
    )
    assert [doc.ids.tolist() for doc in encoded] == list(map(plain_ids, texts))
