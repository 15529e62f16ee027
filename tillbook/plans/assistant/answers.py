"""Question answering pipeline: turn each message into read-only SQL, a chart and a stored reply.

Every stage transforms a DataFrame of all questions, and answers are scoped to the owner's sites. To use a language
model instead of the vocabulary-based parser, have it populate ``request`` and pass the questions to ``build_replies``.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    case_when,
    first_matching_label,
    null_to_empty,
    null_to_zero,
    present,
    make_struct,
    stable_uuid,
)
from tillbook.operators.merging import join_aggregate
from tillbook.plans.assistant.figures import compute_figures
from tillbook.plans.assistant.questions import parse_questions
from tillbook.plans.assistant.sql_log import with_textual_verdict
from tillbook.plans.assistant.statements import is_ordered_by_value, plan_answers
from tillbook.plans.charts.building import page_data, page_document, settings_json
from tillbook.plans.chat.intake import touch_conversations, read_valid_messages
from tillbook.sources.folders import stage
from tillbook.sources.warehouse import Warehouse, read_table

REPLY_POINTS_PER_PAGE = 500
_DEFAULT_SERIES = "value"
_THANKS_REPLY = "You're welcome!"
_NO_SITES_REPLY = (
    "No site is connected to your account yet, so I have no sales to look at."
)
_NO_DATA_REPLY = "I found no orders that match."
_REFUSED_REPLY = "I may not run the query that this would take."
_CLARIFICATION_REPLY = "I'm not sure what to look up. Which figure would you like, for which of your sites and which period?"
_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_ANSWER_COLUMNS = ["outcome", "sql", "page", "chart", "reply"]


def _build_chart_points(plans: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row per ``answer_id`` and ``label``, with ``point_no``, ``values`` by series and their ``total``.

    There are far more points than answers, but each answer has at most one per site, item or day of its account.
    Points therefore stay partitioned by ``answer_id`` until they are aggregated into pages.
    """
    series_entry = F.struct(F.ifnull("series", F.lit(_DEFAULT_SERIES)), "value")
    points = metrics.groupBy("answer_id", null_to_empty("label").alias("label")).agg(
        F.round(F.sum("value"), 2).alias("total"),
        F.map_from_entries(F.collect_list(series_entry)).alias("values"),
    )
    direction = (
        F.when(F.col("rank") == "bottom", 1)
        .when(is_ordered_by_value(), -1)
        .otherwise(0)
    )
    points = points.join(
        plans.select("answer_id", "count", direction.alias("direction")), "answer_id"
    )
    rank_window = Window.partitionBy("answer_id").orderBy(
        F.col("direction") * F.col("total"), "label"
    )
    ranked = points.withColumn("point_no", F.row_number().over(rank_window))
    return ranked.filter(
        F.col("count").isNull() | (F.col("point_no") <= F.col("count"))
    )


def _chart_settings() -> Column:
    chart_type = F.col("chart_type")
    title = F.col("title")
    is_single_series = F.col("series_by").isNull()
    columns = F.array(
        make_struct(key=F.lit("label"), label=F.lit("Name")),
        make_struct(key=F.lit(_DEFAULT_SERIES), label=title),
    )
    return settings_json(
        type=chart_type,
        title=title,
        xAxis=F.when(chart_type.rlike("^(bar|line)"), "label"),
        yAxis=F.when(
            chart_type.rlike("^(bar|line)") & is_single_series, _DEFAULT_SERIES
        ),
        series=F.when(~is_single_series, F.col("series")),
        nameKey=F.when(chart_type == "pie", "label"),
        valueKey=F.when(chart_type == "pie", _DEFAULT_SERIES),
        value=F.when(chart_type == "card", F.col("highest.total")),
        label=F.when(chart_type == "card", title),
        columns=F.when(chart_type == "table", columns),
    )


def _summary_text() -> Column:
    """Build a Markdown sentence reporting the single point, or the highest and lowest points across all pages."""

    def format_point(point_col: str) -> Column:
        formatted_total = F.call_function(
            "format_number", F.col(point_col)["total"], F.lit("#,##0.##")
        )
        return F.trim(
            F.format_string("%s **%s**", F.col(point_col)["label"], formatted_total)
        )

    range_summary = F.format_string(
        "%s ranges from %s down to %s.",
        "title",
        format_point("highest"),
        format_point("lowest"),
    )
    return F.when(F.col("points") > 1, range_summary).otherwise(
        F.format_string("%s: %s.", "title", format_point("highest"))
    )


def _build_chart_pages(plans: DataFrame, points: DataFrame) -> DataFrame:
    """Return one row per ``page`` of each non-empty answer, with its ``chart`` document and the answer's ``summary``."""
    answer_window = Window.partitionBy("answer_id")
    all_series = F.collect_set(F.sort_array(F.map_keys("values"))).over(answer_window)
    answer_stats = {
        "points": F.count("*").over(answer_window),
        "highest": F.max(F.struct("total", "label")).over(answer_window),
        "lowest": F.min(F.struct("total", "label")).over(answer_window),
        "series": F.sort_array(F.array_distinct(F.flatten(all_series))),
    }
    values = F.transform(
        "series",
        lambda name: null_to_zero(F.try_element_at("values", name)).cast("variant"),
    )
    label = F.col("label").cast("variant")
    point = F.map_from_arrays(
        F.array_prepend("series", "label"), F.concat(F.array(label), values)
    )
    page = F.ceil(F.col("point_no") / REPLY_POINTS_PER_PAGE).alias("page")
    serialized_points = points.withColumns(answer_stats).withColumn(
        "point", F.to_json(point)
    )
    pages = serialized_points.groupBy("answer_id", page).agg(
        page_data(), *(F.first(name).alias(name) for name in answer_stats)
    )
    charts = pages.join(plans, "answer_id").withColumn("settings", _chart_settings())
    return charts.select(
        "answer_id",
        "page",
        _summary_text().alias("summary"),
        page_document().alias("chart"),
    )


def build_replies(
    questions: DataFrame, locations: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Add ``outcome``, ``sql`` and ``reply`` to each question, with one row per ``page`` of its ``chart``.

    Requests are deduplicated, so each answer is computed once, and only if its SQL passes the read-only check. The
    check ignores string literals, so a site name such as 'Grant Park' is allowed. Accounts with no sites get a
    dedicated reply, since rephrasing the question would not help.
    """
    request_id = F.sha2(F.to_json(F.struct("account_id", "request")), 256)
    has_sites = F.isnotnull("has_sites")
    site_owners = locations.select(
        "account_id", F.lit(True).alias("has_sites")
    ).distinct()
    with_site_flag = join_aggregate(
        questions, site_owners, ["account_id"], "left"
    ).select(*questions.columns, "has_sites")
    questions = stage(
        with_site_flag.withColumns(
            {"request_id": request_id, "request": F.when(has_sites, F.col("request"))}
        )
    )
    requests = (
        questions.filter(F.col("request").isNotNull())
        .select("request_id", "account_id", "request")
        .distinct()
    )
    # The answer ID is repeated on every point, so use a compact numeric surrogate key instead of the hash.
    requests = stage(requests.withColumn("answer_id", F.monotonically_increasing_id()))
    plans = plan_answers(requests).withColumnRenamed("statement", "sql")
    plans = stage(
        with_textual_verdict(
            plans.withColumn("statement", F.regexp_replace("sql", "'[^']*'", "''"))
        )
    )
    is_allowed = F.col("verdict") == "allowed"
    charts = _build_chart_pages(
        plans,
        _build_chart_points(
            plans, compute_figures(plans.filter(is_allowed), locations, orders, lines)
        ),
    )
    request_sql = plans.select("answer_id", "sql", "verdict").join(
        requests.select("answer_id", "request_id"), "answer_id"
    )
    answers = stage(request_sql.join(charts, "answer_id", "left").drop("answer_id"))

    unrecognized_hint = F.concat(
        F.lit(" I couldn't place: "), present(F.array_join("unread", ", ")), F.lit(".")
    )
    outcomes = {
        "thanks": (F.col("thanks"), F.lit(_THANKS_REPLY)),
        "no_sites": (~has_sites, F.lit(_NO_SITES_REPLY)),
        "unclear": (
            F.col("sql").isNull(),
            F.concat(F.lit(_CLARIFICATION_REPLY), null_to_empty(unrecognized_hint)),
        ),
        "refused": (~is_allowed, F.lit(_REFUSED_REPLY)),
        "no_data": (F.col("chart").isNull(), F.lit(_NO_DATA_REPLY)),
        "answered": (F.lit(True), F.col("summary")),
    }
    reply_columns = {
        "outcome": first_matching_label(
            {name: condition for name, (condition, _) in outcomes.items()}
        ),
        "reply": case_when(outcomes.values()),
        "page": F.ifnull("page", F.lit(1)),
    }
    passthrough_columns = questions.drop(
        "request_id", "request", "unread", "thanks", "has_sites"
    ).columns
    return (
        questions.join(answers, "request_id", "left")
        .withColumns(reply_columns)
        .select(*passthrough_columns, *_ANSWER_COLUMNS)
    )


def answer_messages(messages: DataFrame, data_dir: str) -> DataFrame:
    """Answer every 'user' message in ``messages`` using the sales data for its ``account_id`` in ``data_dir``."""
    tables = ("pos_locations", "pos_orders", "pos_order_items")
    locations, orders, lines = (
        read_table(messages.sparkSession, data_dir, table) for table in tables
    )
    return build_replies(
        parse_questions(messages, locations, lines), locations, orders, lines
    )


def answer_question(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer every question in the chat log, using the preceding messages as context.

    Large charts are paginated, with one row per page. Replies are written to ``assistant_replies`` as 'ai' messages,
    timestamped just after their question and with the SQL and chart as metadata. Their conversations are marked
    as active.
    """
    warehouse = Warehouse(spark, output_dir, data_dir)
    answers = answer_messages(
        read_valid_messages(spark, data_dir, "role", "content"), data_dir
    )
    answers = answers.withColumn(
        "reply_id",
        stable_uuid(F.lit("reply"), "message_id", F.col("page").cast("string")),
    )
    sql_metadata = F.to_json(F.struct("sql"), _IGNORE_NULLS_OPTIONS)
    full_metadata = F.concat(
        F.lit('{"chart":'), "chart", F.lit(","), F.substr(sql_metadata, F.lit(2))
    )
    replies = answers.select(
        F.col("reply_id").alias("message_id"),
        "conversation_id",
        "account_id",
        F.lit("ai").alias("role"),
        F.col("reply").alias("content"),
        F.ifnull(full_metadata, sql_metadata).alias("metadata"),
        F.timestamp_micros(F.unix_micros("created_at") + F.col("page")).alias(
            "created_at"
        ),
    )
    conversations = touch_conversations(warehouse.read("chat_conversations"), replies)
    warehouse.replace_all(
        {"assistant_replies": replies, "chat_conversations": conversations}
    )
    return answers.select("message_id", "conversation_id", "reply_id", *_ANSWER_COLUMNS)


def answer_owner_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the assistant on the evaluation set to see which questions it understands. Replies are not persisted."""
    messages = read_table(spark, data_dir, "owner_questions").select(
        F.col("question_id").alias("message_id"),
        F.col("conversation_no").alias("conversation_id"),
        "account_id",
        F.col("asked_at").alias("created_at"),
        F.lit("user").alias("role"),
        F.col("question").alias("content"),
    )
    return answer_messages(messages, data_dir).select(
        F.col("message_id").alias("question_id"), *_ANSWER_COLUMNS
    )
