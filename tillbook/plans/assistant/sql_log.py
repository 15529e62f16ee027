"""Audit, analyze and replay the SQL logged with the assistant's messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    case_when,
    first_matching_label,
    alias_columns,
    null_to_zero,
    make_struct,
)
from tillbook.functions.json_values import VARIANT, string
from tillbook.operators.merging import join_aggregate
from tillbook.operators.rows import with_columns_evaluated_once, parse_valid_documents
from tillbook.plans.assistant.bulk import run_statements, statement_id
from tillbook.plans.assistant.dialect import COMMENT_PATTERN, LITERAL_PATTERN
from tillbook.plans.assistant.gate import RELATIONS, WRITE_KEYWORDS
from tillbook.plans.gold.views import METADATA_COLUMNS
from tillbook.sources.folders import checkpoint
from tillbook.sources.warehouse import Warehouse, read_table

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_IDENTIFIER_PATTERN = r"""(?:\w+|"[^"]*"|`[^`]*`)"""
# A function name and its opening parenthesis form a single token.
_TOKEN_PATTERN = rf"distinct\s+from\b|(?:from|join|lateral|select|where)\b|{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*+\(?|[(),]"
_SCHEMA_AND_QUOTES_PATTERN = r'^"?public"?\.|["`]'
_FROM_CLAUSE_TERMINATORS = "where group order having window limit offset fetch union intersect except returning set".split()


def logged_statements(messages: DataFrame) -> DataFrame:
    """Return the deduplicated messages that have a SQL ``statement`` in their metadata."""
    return (
        parse_valid_documents(
            messages.filter(F.col("metadata").isNotNull()), "metadata", {"sql": VARIANT}
        )
        .select(
            "message_id",
            "account_id",
            "created_at",
            string(F.col("document.sql")).alias("statement"),
        )
        .filter(F.col("statement").isNotNull())
        .distinct()
    )


def _keyword_pattern(*keywords: str) -> str:
    return rf"(?<!\w)(?:{'|'.join(keywords)})(?!\w)"


def with_textual_verdict(statements: DataFrame) -> DataFrame:
    """Add the ``verdict`` of the dashboard's text-based SQL check and any forbidden ``keyword`` it found.

    This check treats literals and comments as code and requires only one allowed table, so it is
    stricter than ``SqlSandbox`` in some cases and more permissive in others.
    """

    def matches(pattern: str) -> Column:
        return F.col("statement").rlike(f"(?i){pattern}")

    forbidden_keyword = first_matching_label(
        {keyword: matches(_keyword_pattern(keyword)) for keyword in WRITE_KEYWORDS}
    )
    verdict = first_matching_label(
        {
            "not_select": ~matches(f"^{_WHITESPACE_PATTERN}*(?:SELECT|WITH)"),
            "cte_without_select": matches(f"^{_WHITESPACE_PATTERN}*WITH")
            & ~matches(_keyword_pattern("SELECT")),
            "forbidden_keyword": matches(_keyword_pattern(*WRITE_KEYWORDS)),
            "allowed": matches(
                f"{_keyword_pattern('FROM', 'JOIN')}{_WHITESPACE_PATTERN}+[\"`]?{_keyword_pattern(*RELATIONS)}"
            ),
        }
    ).otherwise("no_allowed_table")
    keyword = F.when(F.col("verdict") == "forbidden_keyword", forbidden_keyword)
    return statements.withColumn("verdict", verdict).withColumn("keyword", keyword)


def _audit_logged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_textual_verdict(
        logged_statements(read_table(spark, data_dir, "chat_messages"))
    )


def sql_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dashboard's text-based read-only check to every logged statement without executing it."""
    return _audit_logged_statements(spark, data_dir).select(
        "message_id", "verdict", "keyword"
    )


def extract_metadata_key_usage(messages: DataFrame) -> DataFrame:
    """Return one row per ``metadata_key`` reference in the logged statements."""
    keys = F.regexp_extract_all(
        "statement",
        F.lit(rf"(?i:metadata){_WHITESPACE_PATTERN}*->>{_WHITESPACE_PATTERN}*'(\w+)'"),
        1,
    )
    return logged_statements(messages).withColumn("metadata_key", F.explode(keys))


def sql_field_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize metadata key usage in logged statements to identify candidate columns for ``ai_orders``."""
    return (
        extract_metadata_key_usage(read_table(spark, data_dir, "chat_messages"))
        .groupBy("metadata_key")
        .agg(
            *alias_columns(
                use_count=F.count("*"),
                message_count=F.count_distinct("message_id"),
                account_count=F.count_distinct("account_id"),
                last_used=F.max("created_at"),
                in_view=F.col("metadata_key").isin(*METADATA_COLUMNS),
            )
        )
    )


def _extract_table_names(sql: Column) -> Column:
    """Extract the table names that follow FROM, JOIN or a comma in a FROM clause.

    The parser state holds a stack with one character per nesting level: 's' in a select list, 'f' in a FROM clause,
    and '-' elsewhere, as in EXTRACT(HOUR FROM ...).
    """

    def consume_token(state: Column, token: Column) -> Column:
        clause_stack = state["clauses"]
        expects_table = state["expected"]
        table_names = state["names"]
        current_clause = F.left(clause_stack, F.lit(1))
        outer_clauses = F.substr(clause_stack, F.lit(2))

        def make_state(
            clause: Column | str,
            stack_tail: Column,
            expect_table_next: Column | bool,
            names: Column = table_names,
        ) -> Column:
            return make_struct(
                clauses=F.concat(F.lit(clause), stack_tail),
                expected=F.lit(expect_table_next),
                names=names,
            )

        return case_when(
            [
                (
                    token == "(",
                    make_state(
                        F.when(expects_table, "f").otherwise("-"),
                        clause_stack,
                        expects_table,
                    ),
                ),
                (token.endswith("("), make_state("-", clause_stack, False)),
                (token == ")", make_state("", outer_clauses, False)),
                (
                    token.isin("select", "with", "values", "delete"),
                    make_state("s", outer_clauses, False),
                ),
                (
                    (token == "from") & (current_clause == "s") | (token == "join"),
                    make_state("f", outer_clauses, True),
                ),
                (
                    token == ",",
                    make_state(current_clause, outer_clauses, current_clause == "f"),
                ),
                (
                    token.isin(*_FROM_CLAUSE_TERMINATORS) & (current_clause == "f"),
                    make_state("-", outer_clauses, False),
                ),
                (token.isin("lateral", "only") | ~expects_table, state),
            ]
        ).otherwise(
            make_state(
                current_clause,
                outer_clauses,
                False,
                F.array_append(
                    table_names, F.regexp_replace(token, _SCHEMA_AND_QUOTES_PATTERN, "")
                ),
            )
        )

    initial_state = make_struct(
        clauses=F.lit("-"), expected=F.lit(False), names=F.array().cast("array<string>")
    )
    return F.aggregate(
        F.regexp_extract_all(sql, F.lit(_TOKEN_PATTERN), 0),
        initial_state,
        consume_token,
    )["names"]


def sql_relation_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which relations logged statements reference together to identify joins worth exposing as views.

    ``all_offered`` is false if any of the relations is not exposed by the sandbox.
    """
    stripped_sql = F.regexp_replace(
        F.lower("statement"), f"{LITERAL_PATTERN}|{COMMENT_PATTERN}", " "
    )
    cte_names = F.regexp_extract_all(
        stripped_sql,
        F.lit(r'\b(\w+)"?\s*(?:\([\w\s,]*\))?\s+as\s*(?:materialized\s*)?\('),
        1,
    )
    relations = F.sort_array(
        F.array_except(_extract_table_names(stripped_sql), cte_names)
    )
    return (
        with_columns_evaluated_once(
            logged_statements(read_table(spark, data_dir, "chat_messages")),
            relations=relations,
        )
        .groupBy("relations")
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("account_id").alias("account_count"),
            F.max("created_at").alias("last_used"),
        )
        .filter(F.size("relations") > 0)
        .withColumn(
            "all_offered", F.forall("relations", lambda name: name.isin(*RELATIONS))
        )
    )


def replay_logged_sql(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay every logged statement that the dashboard allowed and report the outcome for each message.

    ``status`` is 'ok' (with a ``row_count``), 'not_allowed' (by the dashboard's check), 'refused' (by the
    sandbox) or 'failed'. All result rows are written as JSON to ``replay_results``, keyed by ``statement_id``
    and ``row_no``. A rerun with the same ``output_dir`` executes only statements not yet run against these tables.
    """
    statements = checkpoint(
        _audit_logged_statements(spark, data_dir).select(
            "message_id", "statement", "verdict"
        )
    )
    is_allowed = F.col("verdict") == "allowed"
    warehouse = Warehouse(spark, output_dir)
    results = run_statements(
        statements.filter(is_allowed), data_dir, f"{warehouse.root}/statement_results"
    )
    outcomes = (
        warehouse.replace("replay_results", results)
        .groupBy("statement_id")
        .agg(*alias_columns(rows=F.count("row"), error=F.max("error")))
    )
    status = first_matching_label(
        {
            "not_allowed": ~is_allowed,
            "ok": F.col("error").isNull(),
            "refused": F.col("error").startswith("Refused"),
        }
    ).otherwise("failed")
    statements_with_ids = statements.withColumn(
        "statement_id", statement_id("statement")
    )
    return join_aggregate(
        statements_with_ids, outcomes, ["statement_id"], "left"
    ).select(
        "message_id",
        "statement_id",
        "statement",
        *alias_columns(
            status=status,
            row_count=F.when(status == "ok", null_to_zero("rows")),
            error=F.when(is_allowed, F.col("error")).otherwise(F.col("verdict")),
        ),
    )
