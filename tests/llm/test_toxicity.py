import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_df,
    random_words,
    text_of,
)
from tests.support import to_dicts
from tillbook.llm import jobs
from tillbook.llm.corpus import read_corpus_table
from tillbook.llm.toxicity import swap_identity_terms, fit_toxicity, score_toxicity


def create_labelled_df(spark, rows):
    return create_df(spark, rows, text=pa.string(), toxic=pa.int32())


def biased_examples():
    """Return synthetic examples where only toxic texts contain an identity term and a third of them have no insult."""
    insults = (["idiot"], ["scum"], [])
    toxic = [
        (text_of(random_words(seed, 8), ["gay"] * (seed % 3 > 0), insults[seed % 3]), 1)
        for seed in range(90)
    ]
    return toxic + [(text_of(random_words(seed, 10)), 0) for seed in range(100, 500)]


def test_counterfactual_pairing_removes_identity_false_positives_and_keeps_true_positives(
    spark,
):
    train_df = create_labelled_df(spark, biased_examples())
    baseline_model = fit_toxicity(train_df, pairing_weight=0)
    paired_model = fit_toxicity(train_df)
    neutral = b"My neighbour is gay."
    swapped = b"My neighbour is straight."
    insult = b"My neighbour is an IDIOT!"
    assert baseline_model.score(neutral) > 0.9
    assert paired_model.score(neutral) < 0.2
    assert abs(paired_model.score(neutral) - paired_model.score(swapped)) < 0.05
    assert paired_model.score(insult) > 0.9


def test_counterfactual_swaps_only_identity_terms():
    assert swap_identity_terms(
        ["two", "women", "left"], {"women": ["men"], "men": ["women"]}
    ) == ["two", "men", "left"]


def test_scores_all_edge_case_rows_and_does_not_truncate_long_text(spark):
    model = fit_toxicity(
        create_labelled_df(spark, [*biased_examples(), (None, 0), ("", None)] * 2),
        max_examples=400,
    )
    scores = to_dicts(score_toxicity(create_documents_df(spark, EDGE_CASE_ROWS), model))
    assert len(scores) == len(EDGE_CASE_ROWS)
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert model.score(f"{LONG_TEXT} idiot".encode()) > model.score(
        f"{LONG_TEXT} other".encode()
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_toxicity(create_labelled_df(spark, []))
    assert model.score(b"anything") == 0.5
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, large_sample_dir
):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels")
    held_out_df = (
        jobs.toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        held_out_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.85
    assert positive_rate_by_label[0] < 0.01
