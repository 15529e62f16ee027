"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block cell content count document draw family first head kept last length measures n_words position row score
    seed set_id shingles size spans start tail
""".split()


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(length)]


def text_of(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def replace_words(words: list[str], *positions: int, mark: str = "x") -> list[str]:
    """Return a copy of ``words`` with the given positions replaced by placeholders prefixed with ``mark``."""
    return [
        f"{mark}{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def create_df(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(columns)))


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns that collide with internal column names."""
    base_df = create_df(spark, list(rows), doc_id=pa.int64(), text=pa.string())
    return base_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


LONG_TEXT = text_of(random_words(1, 60_000))
# Null, empty, whitespace-only and very long texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, "a b"),
    (5, "a b"),
    (6, "c"),
    (6, "d e"),
    (None, "f"),
]
EDGE_CASE_DOCUMENTS = {1: "", 2: "", 3: " \n\t", 4: LONG_TEXT, 5: "a b", 6: "d e"}
