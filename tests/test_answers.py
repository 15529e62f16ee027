"""Test the assistant's answers against manually calculated values. All chat messages are synthetic."""

import json
import re

import pytest

from tests import builders as b
from tests.support import to_dicts, index_by_key
from tillbook.plans.assistant import answer_owner_questions, answer_question
from tillbook.plans.assistant import answers as answering
from tillbook.plans.assistant.gate import SqlSandbox
from tillbook.plans.charts import chart_location_table
from tillbook.plans.charts.documents import validate_charts
from tillbook.plans.charts.frames import table_columns
from tillbook.sources.warehouse import read_table

SITES = ["Downtown", "Airport", "Elm Mall", "University", "O'Hare Corner"]
OTHER_ACCOUNT_LOCATION = b.location("Rival Pier", name="Rival Pier", account_id="A2")
CARD, CASH = (json.dumps({"payment_type": kind}) for kind in ("CARD", "CASH"))
DELIVERED = {
    "fulfillment_method": "DELIVERY",
    "source_name": "doordash",
    "metadata": '{"commission": 600}',
}
ORDERS = [
    b.order("o1", "Downtown", 1000, tip_amount=150, tax_amount=80, metadata=CARD),
    b.order(
        "o2",
        "Downtown",
        2000,
        created_at=b.hours_from_noon(24),
        fulfillment_method="PICKUP",
        metadata=CASH,
    ),
    b.order("o3", "Airport", 4000, created_at=b.hours_from_noon(26), **DELIVERED),
    b.order("o4", "Elm Mall", 500, metadata=CARD),
    b.order("o5", "University", 250, created_at=b.utc_datetime("2024-12-31T09:00")),
    b.order("o6", "O'Hare Corner", 100),
    b.order("o7", "Airport", 9900, status="voided"),
    b.order("o8", "Rival Pier", 70000),
]
LINES = [
    b.line("o1", "Taco", 3),
    b.line("o3", "Latte", 5, 800, category="Hot Drinks"),
    b.line("o4", "Fish Taco", 1),
    b.line("o6", "Smoky Prawn Skillet (Large)", 2, 0),
    b.line("o6", "Plain Prawn Skillet", 2, 0),
    b.line("o6", "Fig Skillet", 2, 0),
    b.line("o4", "", 9, 0, category="Unknown"),
]

# Expected chart type and values by label. Each question is asked on 4 January in a separate conversation.
EXPECTED_ANSWERS = {
    "Show me total sales by location": (
        "bar",
        {
            "Airport": 40,
            "Downtown": 30,
            "Elm Mall": 5,
            "University": 2.5,
            "O'Hare Corner": 1,
        },
    ),
    "What was the revenue yesterday?": ("card", {"": 60}),
    "List the top 2 selling items": ("bar-horizontal", {"Latte": 5, "Taco": 3}),
    "Which 1 dishes should we stop selling?": ("bar-horizontal", {"Fish Taco": 1}),
    "Compare sales between Downtown and Airport": (
        "bar",
        {"Airport": 40, "Downtown": 30},
    ),
    "Downtown vs University revenue, please": (
        "bar",
        {"Downtown": 30, "University": 2.5},
    ),
    "Compare Downtown and the Mall": ("bar", {"Downtown": 30, "Elm Mall": 5}),
    "Which site had the highest sales?": ("bar", {"Airport": 40}),
    "Sales for December 31st": ("card", {"": 2.5}),
    "Hourly sales on the 3rd?": ("bar", {"12:00": 20, "14:00": 40}),
    "Chart daily revenue in the first week": (
        "line",
        {"2025-01-02": 16, "2025-01-03": 60},
    ),
    "Daily sales at Downtown this week": ("line", {"2025-01-02": 10, "2025-01-03": 20}),
    "Daily sales at Airport this week": ("line", {"2025-01-03": 40}),
    "Daily sales at Elm Mall since 2025-01-01": ("line", {"2025-01-02": 5}),
    "Best selling items at the Mall?": ("bar-horizontal", {"Fish Taco": 1}),
    "Drink sales across all sites": ("bar", {"Airport": 40}),
    "Which category brings the most revenue?": ("bar", {"Hot Drinks": 40}),
    "Delivery against dine-in revenue": ("bar", {"DELIVERY": 40, "DINE_IN": 18.5}),
    "How much did we take via DoorDash?": ("card", {"": 40}),
    "Takeout orders per site": ("bar", {"Downtown": 1}),
    "Peak hours for each site yesterday": ("table", {"Airport": 14, "Downtown": 12}),
    "Average order value per channel": ("bar", {"doordash": 40, "toast": 7.7}),
    "Delivery orders over time": ("line", {"2025-01-03": 1}),
    "The most popular payment methods": ("pie", {"CARD": 2, "CASH": 1}),
    "Tips at Downtown by weekday": ("bar", {"4 Thu": 1.5, "5 Fri": 0}),
    "Why so many voids on 2025-01-02?": ("bar", {"Airport": 1}),
    "¿Cuánto vendimos en O'Hare Corner?": ("card", {"": 1}),
    "Is the Prawn Skillet still worth its place at O'Hare Corner?": (
        "line",
        {"2024-12-30": 4},
    ),
    "Sales last month": ("card", {"": 2.5}),
    "How much tax did we collect?": ("card", {"": 0.8}),
    "How much commission did we pay?": ("card", {"": 6}),
    "What was DoorDash revenue?": ("card", {"": 40}),
    "Revenue in December": ("card", {"": 2.5}),
    "Sales for the last 2 days": ("card", {"": 60}),
    "Monthly revenue": ("line", {"2024-12": 2.5, "2025-01": 76}),
    "Revenue by city": ("bar", {"Springfield": 78.5}),
    "Revenue excluding delivery": ("card", {"": 38.5}),
    "Order count on all channels but DoorDash, leaving out takeout": ("card", {"": 4}),
    "Revenue from January 1 to January 3": ("card", {"": 76}),
    "Sales between 31 Dec 2024 and Jan 2, 2025": ("card", {"": 18.5}),
    "Revenue this week vs last month": ("bar", {"last month": 2.5, "this week": 78.5}),
    "Bottom two sites by revenue": ("bar", {"O'Hare Corner": 1, "University": 2.5}),
    "Which day had the highest number of voided orders?": ("bar", {"2025-01-02": 1}),
    "How many latte from Jan 1 through Jan 3?": ("card", {"": 5}),
    "Units of latte vs fish taco": ("bar", {"latte": 5, "fish taco": 1}),
    "so " * 3000 + "how much fish taco?": ("card", {"": 5}),
}
EXPECTED_OUTCOMES = {
    "thanks!": "thanks",
    " \t": "unclear",
    "'; DROP TABLE x; --": "unclear",
    "How did Atlantis Pier do?": "unclear",
    "Is the Moon Cake still worth its place at Downtown?": "unclear",
    "Revenue at atlantis": "unclear",
    "Revenue at Rival Pier": "unclear",
    "How much rent did we pay?": "unclear",
    "Sales on rainy days": "unclear",
    "Sales on weekdays": "unclear",
    "How many sites do we have?": "unclear",
    "Revenue and tips": "unclear",
    "Tax by item": "unclear",
    "Sales on February 30": "unclear",
    "Sales on 2020-01-01": "no_data",
}
FOLLOW_UP = "same again, but only card payments"
COMPARISON = "Plot pickup against dine-in since 2025-01-02"


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("replies"))


@pytest.fixture(scope="module")
def data_dir(tables):
    questions = [*EXPECTED_ANSWERS, *EXPECTED_OUTCOMES, COMPARISON]
    turns = [(question, question, question) for question in questions]
    turns += [("first", "C1", "Sales by site"), ("follow-up", "C1", FOLLOW_UP)]
    turns += [("second follow-up", "C1", "What about tips instead?")]
    turns += [
        *((f"filler {i}", "C1", "thanks") for i in range(4)),
        ("forgotten", "C1", FOLLOW_UP),
    ]
    messages = [
        b.message(message_id, text, 48 + i / 100, conversation_id=conversation_id)
        for i, (message_id, conversation_id, text) in enumerate(turns)
    ]
    return tables(
        pos_locations=[
            *(b.location(site, name=site) for site in SITES),
            OTHER_ACCOUNT_LOCATION,
        ],
        pos_orders=ORDERS,
        pos_order_items=LINES,
        chat_conversations=[
            *(b.conversation(key) for key in ("C1", *questions)),
            b.conversation("C3", "A3"),
        ],
        chat_messages=[
            *messages,
            b.message(
                "siteless",
                "Sales at Airport",
                49,
                conversation_id="C3",
                account_id="A3",
            ),
        ],
    )


@pytest.fixture(scope="module")
def answers(spark, data_dir, output_dir):
    return {
        row["message_id"]: row
        for row in to_dicts(answer_question(spark, data_dir, output_dir))
    }


def extract_chart(answer):
    assert answer["outcome"] == "answered", answer
    chart = json.loads(answer["chart"])
    return chart["type"], [(point["label"], point["value"]) for point in chart["data"]]


@pytest.mark.parametrize(
    "question", EXPECTED_ANSWERS, ids=lambda question: question[-50:]
)
def test_returns_expected_chart(answers, question):
    chart_type, values = EXPECTED_ANSWERS[question]
    assert extract_chart(answers[question]) == (chart_type, list(values.items()))


@pytest.mark.parametrize("question", EXPECTED_OUTCOMES)
def test_returns_text_only_reply_when_there_are_no_results(answers, question):
    answer = answers[question]
    assert (answer["outcome"], answer["chart"]) == (EXPECTED_OUTCOMES[question], None)
    assert answer["reply"]


def test_account_without_sites_returns_no_sites_outcome(answers):
    answer = answers["siteless"]
    assert (answer["outcome"], answer["sql"], answer["chart"]) == (
        "no_sites",
        None,
        None,
    )
    assert answer["reply"].startswith("No site is connected")


def test_time_series_comparison_has_one_series_per_group(answers):
    chart = json.loads(answers[COMPARISON]["chart"])
    assert (chart["type"], chart["series"]) == ("line-multi", ["DINE_IN", "PICKUP"])
    assert [(point["DINE_IN"], point["PICKUP"]) for point in chart["data"]] == [
        (16, 0),
        (0, 20),
    ]


def test_follow_up_uses_previous_question_within_context_window(answers):
    assert extract_chart(answers["follow-up"]) == (
        "bar",
        [("Downtown", 10), ("Elm Mall", 5)],
    )
    assert "Downtown **10** down to Elm Mall **5**" in answers["follow-up"]["reply"]
    assert extract_chart(answers["second follow-up"]) == (
        "bar",
        [("Downtown", 1.5), ("Elm Mall", 0)],
    )
    assert answers["forgotten"]["outcome"] == "unclear"


def test_replies_are_stored_with_valid_charts(spark, answers, output_dir):
    replies_df = read_table(spark, output_dir, "assistant_replies")
    assert index_by_key(replies_df, "message_id", "content") == {
        row["reply_id"]: row["reply"] for row in answers.values()
    }
    chart_reply_ids = [row["reply_id"] for row in answers.values() if row["chart"]]
    assert index_by_key(
        validate_charts(replies_df), "message_id", "verdict"
    ) == dict.fromkeys(chart_reply_ids, "ok")
    assert all(
        row["updated_at"] > b.hours_from_noon(48)
        for row in to_dicts(read_table(spark, output_dir, "chat_conversations"))
    )


def assert_sql_matches_chart(sandbox, answer):
    data = json.loads(answer["chart"])["data"] if answer["chart"] else []
    rows = [row for row in to_dicts(sandbox.query(answer["sql"])) if row["value"]]
    expected = {
        (point["label"], key): point[key]
        for point in data
        for key in point
        if key != "label" and point[key]
    }
    assert {
        (str(row.get("label", "")), row.get("series", "value")): float(row["value"])
        for row in rows
    } == expected


def test_answer_sql_reproduces_chart_values_in_sandbox(spark, data_dir, answers):
    sandbox = SqlSandbox(spark, data_dir)
    for answer in answers.values():
        if answer["sql"]:
            assert_sql_matches_chart(sandbox, answer)


def test_most_scored_questions_generate_sql_matching_their_charts(spark, sample_dir):
    answers = to_dicts(answer_owner_questions(spark, sample_dir).orderBy("question_id"))
    answers_with_sql = [answer for answer in answers if answer["sql"]]
    sandbox = SqlSandbox(spark, sample_dir)
    assert len(answers_with_sql) > 0.8 * len(answers)
    for answer in answers_with_sql[::40]:
        assert_sql_matches_chart(sandbox, answer)


def test_large_chart_is_paginated_without_truncation(spark, tables):
    sites = [f"Place {i}" for i in range(1, 1201)]
    data_dir = tables(
        pos_locations=[b.location(site, name=site) for site in sites],
        pos_orders=[b.order(site, site, 100 * i) for i, site in enumerate(sites, 1)],
        chat_conversations=[b.conversation()],
        chat_messages=[
            b.message("all", "Revenue per location"),
            b.message("top", "Top 1000 sites"),
        ],
    )
    answers = to_dicts(answer_question(spark, data_dir).orderBy("page"))
    for message_id, last_site_no, page_count in (("all", 1, 3), ("top", 201, 2)):
        pages = [answer for answer in answers if answer["message_id"] == message_id]
        points = [point for page in pages for point in extract_chart(page)[1]]
        assert points == [(f"Place {i}", i) for i in range(1200, last_site_no - 1, -1)]
        assert len(pages) == page_count
        assert pages[0]["reply"].endswith(
            f"Place 1200 **1,200** down to Place {last_site_no} **{last_site_no}**."
        )


def test_pagination_does_not_stage_or_reshuffle_points(
    spark, data_dir, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_stage = answering.stage
    staged_columns = set()

    def spy_stage(df):
        staged_columns.update(df.columns)
        df.explain()
        return original_stage(df)

    monkeypatch.setattr(answering, "stage", spy_stage)
    answering.answer_messages(read_table(spark, data_dir, "chat_messages"), data_dir)
    shuffle_keys = re.findall(
        r"Exchange \w+\((answer_id#\d+L?, .*)\d+\)", capsys.readouterr().out
    )
    assert "chart" in staged_columns and "label" not in staged_columns
    assert len([keys for keys in shuffle_keys if re.search("label|page", keys)]) == 1


def test_scorecard_includes_column_labels(spark, odd_dir):
    scorecard_df = chart_location_table(spark, odd_dir)
    assert [
        column["key"] for column in table_columns(scorecard_df)
    ] == scorecard_df.columns
    assert {"key": "revenue_dollars", "label": "Revenue ($)"} in table_columns(
        scorecard_df
    )
