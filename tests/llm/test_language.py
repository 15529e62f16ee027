import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, create_df
from tests.support import to_dicts, index_by_key
from tillbook.llm import jobs
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.language import fit_profiles, identify_languages

EXAMPLES = [
    ("en", "The weather is getting better and the children are playing outside."),
    ("en", "Nothing of this would have happened without them."),
    ("de", "Das Wetter wird schöner und die Kinder spielen draußen."),
    ("ru", "Погода становится лучше, и дети играют на улице."),
]


def create_labelled_df(spark, rows):
    return create_df(spark, rows, lang=pa.string(), text=pa.string())


def reference_profile(text: str, size: int) -> list[str]:
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def test_predictions_match_reference_out_of_place_distance(spark):
    texts = dict(
        enumerate(
            [
                "The other children",
                "die Kinder, 12 Wetter",
                "ДЕТИ играют",
                "the und дети",
            ]
        )
    )
    profiles = fit_profiles(
        create_labelled_df(spark, [*EXAMPLES, (None, "ignored"), ("de", None)]), size=80
    )
    actual = index_by_key(
        identify_languages(create_documents_df(spark, texts.items()), profiles, 30),
        "doc_id",
        "lang_pred",
        "score",
    )
    for doc_id, text in texts.items():
        distances = {}
        for lang in ("de", "en", "ru"):
            lang_profile = reference_profile(
                " ".join(example for label, example in EXAMPLES if label == lang), 80
            )
            doc_ngrams = enumerate(reference_profile(text, 30))
            distances[lang] = sum(
                abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else 80
                for rank, ngram in doc_ngrams
            )
        best, second_best = sorted(distances, key=distances.get)[:2]
        assert actual[doc_id] == (
            best,
            pytest.approx(1 - distances[best] / distances[second_best]),
        )


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_first_language(
    spark,
):
    profiles = fit_profiles(create_labelled_df(spark, EXAMPLES))
    actual = to_dicts(
        identify_languages(
            create_documents_df(spark, [*EDGE_CASE_ROWS, (7, "12 + 3 ²"), (8, "漢字")]),
            profiles,
        )
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 2
    assert {row["doc_id"] for row in actual if row["lang_pred"] == "und"} == {
        1,
        2,
        3,
        7,
    }
    assert {"doc_id": 8, "lang_pred": "de", "score": 0.0} in actual


def test_handles_empty_tables_and_rejects_too_many_languages(spark):
    empty_profiles = fit_profiles(create_labelled_df(spark, []))
    assert empty_profiles.identify(b"hello", 300) == ("und", 0.0)
    assert identify_languages(create_documents_df(spark, []), empty_profiles).isEmpty()
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_profiles(create_labelled_df(spark, EXAMPLES), size=10, max_languages=2)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = (
        jobs.document_languages(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.98
    )
