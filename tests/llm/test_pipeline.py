import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_words,
    create_documents_df,
    random_words,
    text_of,
)
from tests.support import to_dicts, index_by_key
from tillbook.sources.folders import stage


def write_input_tables(
    data_dir, docs, trusted_ids: list[int], benchmark_texts: list[str]
) -> str:
    int_type = pa.int64()
    labels = {
        "doc_id": pa.array(trusted_ids, int_type),
        "quality": pa.array([1] * len(trusted_ids), int_type),
    }
    benchmark = {
        "item_id": pa.array(range(len(benchmark_texts)), int_type),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    tables = {
        "documents": docs.toArrow(),
        "labels": pa.table(labels),
        "benchmark": pa.table(benchmark),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, plain_ids):
    base_words = random_words(10, 200)
    benchmark_words = random_words(11, 20)
    unique_words = random_words(12, 100)
    texts = {
        10: text_of(base_words),
        11: text_of(replace_words(base_words, 100)),
        12: text_of(unique_words, base_words[:60]),
        13: text_of(base_words[50:110]),
        14: text_of(random_words(14, 80), replace_words(benchmark_words, 9)),
        15: "### ".join(random_words(15, 300)),
    }
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *texts.items(),
            (10, texts[10]),
            (None, text_of(random_words(16, 30))),
        ],
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    data_dir = write_input_tables(tmp_path, docs, [4, 10], [text_of(benchmark_words)])
    input_dtypes = docs.dtypes
    doc_ids_by_stage = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    assert doc_ids_by_stage == {
        "quality_rules": {4, 10, 11, 12, 13, 14, None},
        "jaccard_join": {4, 10, 12, 13, 14},
        "substring_dedup": {4, 10, 12, 14},
        "decontamination": {4, 10, 12},
    }
    expected_texts = {4: LONG_TEXT, 10: texts[10], 12: text_of(unique_words)}
    assert {
        doc_id: text.rstrip()
        for doc_id, text in index_by_key(docs, "doc_id", "text").items()
    } == expected_texts
    assert docs.filter(F.col("n_chars") != F.length("text")).isEmpty()

    chunks = to_dicts(
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset")
    )
    packed_ids = np.frombuffer(
        b"".join(chunk["ids"] for chunk in chunks), "<u4"
    ).tolist()
    assert packed_ids == [
        token for text in expected_texts.values() for token in plain_ids(text)
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(tmp_path, create_documents_df(spark, []), [], [])
    ).isEmpty()
