"""Test strict JSON parsing against Python's parser. The corrupted documents are synthetic test data."""

import json
import random

from pyspark.sql import functions as F

from tests.support import index_by_key
from tillbook.functions import json_values as j
from tillbook.operators.rows import with_json_fields, with_parsed_columns

JSON_SCHEMA = {
    "id": j.TEXT,
    "paid": j.BOOLEAN,
    "lines": [{"price": j.AMOUNT, "count": j.INTEGER}],
}
DOCUMENT = '{"id":"a\\"1","x":[{"y":null},1.5],"lines":[{"price":12,"count":-3},{"price":"","count":7}],"paid":true}'


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def parse_object_or_none(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def generate_corrupted_documents():
    rng = random.Random(1)
    for position in range(len(DOCUMENT) + 1):
        prefix, suffix = DOCUMENT[:position], DOCUMENT[position:]
        yield from (prefix, suffix, prefix + suffix[1:])
        yield from (
            prefix + token + suffix
            for token in rng.sample([*"{}[],:\"\\ .0e'", "NaN", "null,", "[1],"], 6)
        )


def test_parses_text_only_if_it_is_a_single_json_object(spark):
    def compute_expected(text):
        document = parse_object_or_none(text)
        if document is None:
            return False, None, None
        lines = document.get("lines")
        paid = document.get("paid")
        prices = None
        if isinstance(lines, list):
            raw_prices = (
                line.get("price") if isinstance(line, dict) else None for line in lines
            )
            prices = [price if type(price) is int else None for price in raw_prices]
        return True, paid if isinstance(paid, bool) else None, prices

    texts = {
        None,
        "{}",
        " {}\n",
        "{}{}",
        "{},{}",
        "{}]}",
        '{"id": NaN}',
        *generate_corrupted_documents(),
    }
    parsed_df = with_json_fields(
        create_text_df(spark, texts), "text", JSON_SCHEMA
    ).select(
        "text",
        F.col("fields").isNotNull().alias("readable"),
        "fields.paid",
        F.transform("fields.lines.price", j.integer).alias("prices"),
    )
    assert index_by_key(parsed_df, "text", "readable", "paid", "prices") == {
        text: compute_expected(text) for text in texts
    }


def test_distinguishes_missing_from_invalid_numbers(spark):
    cases = {"5": (5, 5), "null": (0, 0), '""': (0, None), "9" * 19: (None, None)}
    cases |= dict.fromkeys(['"5"', "5.0", "5e0", "true", "[5]", "{}"], (None, None))
    documents = {
        f'{{"lines": [{{"price": {raw}, "count": {raw}}}]}}': expected
        for raw, expected in cases.items()
    }
    line = F.col("fields.lines")[0]
    integer_cols = {name: j.integer_or_zero(line[name]) for name in ("price", "count")}
    parsed_df = with_json_fields(
        create_text_df(spark, documents), "text", JSON_SCHEMA
    ).withColumns(integer_cols)
    assert index_by_key(parsed_df, "text", "price", "count") == documents


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    cases = {
        '{"ID": "a"}': None,
        '{"id": "a", "id": "b"}': "b",
        '{"id": "a", "lines": 1, "id": "c"}': "c",
    }
    assert (
        index_by_key(
            with_json_fields(create_text_df(spark, cases), "text", JSON_SCHEMA).select(
                "text", "fields.id"
            ),
            "text",
            "id",
        )
        == cases
    )


def test_detects_json_type_of_each_entry(spark):
    text = '{"a": "1", "b": 1, "c": 1e3, "d": false, "e": null, "f": {}, "g": [1, {}], "h": 1, "h": []}'
    df = with_parsed_columns(
        create_text_df(spark, [text]), entries=j.parse_json_map("text")
    ).select(F.explode("entries"))
    expected_types = "string number number boolean null object array array".split()
    assert index_by_key(
        df.withColumn("kind", j.json_type(F.col("value"))), "key", "kind"
    ) == dict(zip("abcdefgh", expected_types))


def test_merges_schemas_recursively():
    merged = j.merge_schemas(
        {"a": j.TEXT, "list": [{"b": j.AMOUNT}]}, {"list": [{"c": {"d": j.TEXT}}]}, {}
    )
    assert merged == {"a": j.TEXT, "list": [{"b": j.AMOUNT, "c": {"d": j.TEXT}}]}
