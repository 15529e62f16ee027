"""Test the catalog jobs' output files, reports and category suggestions."""

import re
from collections import Counter

import pytest

from tests import builders as b
from tests.support import assert_same_rows, to_dicts, index_by_key
from tillbook.plans import catalog
from tillbook.sources.catalog_files import read_catalog
from tillbook.sources.warehouse import Table, read_table


def get_latest_version_path(spark, warehouse_dir, table_name):
    return Table(spark, str(warehouse_dir), table_name).versions()[-1].path


def test_build_writes_catalog_and_item_counts(spark, odd_dir, tmp_path):
    generated_df = catalog.build_item_catalog(spark, odd_dir, str(tmp_path))
    saved_df = read_catalog(
        spark, get_latest_version_path(spark, tmp_path, "generated_catalog")
    )
    assert_same_rows(
        saved_df.select("source_name", "item_id", "name", "category"), generated_df
    )
    expected_counts = Counter(row["source_name"] for row in to_dicts(generated_df))
    counts_df = read_table(spark, str(tmp_path), "generated_catalog_counts")
    assert index_by_key(counts_df, "source_name", "items") == {
        **expected_counts,
        "total": expected_counts.total(),
    }


def test_promotion_is_idempotent_for_names_and_categories(spark, odd_dir, tmp_path):
    first_df = catalog.promote_item_catalog(spark, odd_dir, str(tmp_path))
    paths = (
        get_latest_version_path(spark, tmp_path, name)
        for name in ("promoted_catalog", "generated_catalog")
    )
    second_df = catalog.promote_item_catalog(spark, odd_dir, str(tmp_path), *paths)
    assert_same_rows(second_df.drop("origin"), first_df.drop("origin"))


def test_verification_reports_totals_and_verdict(spark, odd_dir, tmp_path):
    findings = Counter(
        row["finding"]
        for row in to_dicts(catalog.verify_item_catalog(spark, odd_dir, str(tmp_path)))
    )
    (total,) = to_dicts(
        read_table(spark, str(tmp_path), "catalog_verification").filter(
            "source_name = 'total'"
        )
    )
    assert {finding: total[finding] for finding in findings} == findings
    assert total["verdict"] == "issues"


def leave_one_out_scores(entry, entries):
    """Return the entry's score for each label, using a model trained on the other entries from its source."""

    def tokenize_name(item):
        return {"", *re.findall(r"\w+", item["name"].lower())}

    source_entries = [
        other
        for other in entries
        if other is not entry and other["source_name"] == entry["source_name"]
    ]
    training_entries = [
        other
        for other in source_entries
        if other["category"] not in (None, "", "Unknown")
    ]
    scores = Counter()
    for token in tokenize_name(entry):
        if label_counts := Counter(
            other["category"]
            for other in training_entries
            if token in tokenize_name(other)
        ):
            count, label = max((count, label) for label, count in label_counts.items())
            scores[label] += (count / (label_counts.total() + 1)) ** 3
    return scores


def test_suggestions_match_leave_one_out_retraining(spark, tables):
    dishes = {"Latte": "Drinks", "TEA": "Drinks", "Burger": "Mains", "Cake": "Sweets"}
    menu = [
        (f"{style} {dish}", label)
        for dish, label in dishes.items()
        for style in ("Iced", "Smoky", "Big")
    ]
    menu += [
        ("latte latte", "Mains"),
        ("Unique", "Odd"),
        ("green tea", None),
        ("cake", "Unknown"),
        ("🍔", ""),
    ]
    entries = [b.catalog_entry("toast", f"t{i}", *item) for i, item in enumerate(menu)]
    entries.append(b.catalog_entry("square", "alone", "Latte", "Drinks"))
    ignored = [
        b.catalog_entry("toast", "_comment", "Latte"),
        b.catalog_entry("toast", "nameless", None),
        b.catalog_entry("toast", "empty", ""),
    ]
    suggestions_df = catalog.suggest_item_categories(
        spark, tables(item_catalog=entries + ignored)
    )
    actual = index_by_key(suggestions_df, "item_id", "suggested_category", "confidence")
    assert actual.pop("alone") == (None, None)
    assert len(actual) == len(menu)
    for entry in entries[:-1]:
        scores = leave_one_out_scores(entry, entries)
        score, label = max((score, label) for label, score in scores.items())
        assert actual[entry["item_id"]] == (
            label,
            pytest.approx(score / scores.total()),
        )


def test_suggestions_agree_with_most_held_out_labels(spark, large_sample_dir, tmp_path):
    rows = to_dicts(
        catalog.suggest_item_categories(spark, large_sample_dir, str(tmp_path))
    )
    matches = [
        row["suggested_category"] == row["curated_category"]
        for row in rows
        if row["curated_category"]
    ]
    assert sum(matches) >= 0.8 * len(matches) >= 1600
    assert all(0 < row["confidence"] <= 1 for row in rows)
    report = to_dicts(read_table(spark, str(tmp_path), "category_agreement"))
    assert sum(row["labelled"] * row["agreement"] for row in report) == pytest.approx(
        sum(matches)
    )
