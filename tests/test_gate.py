"""Test query validation and execution in the SQL sandbox. All statements are synthetic."""

import json
import re
from collections import Counter

import pytest

from tests import builders as b
from tests.support import to_json_multiset, to_dicts, query_duckdb, index_by_key
from tillbook import plain_sql
from tillbook.plans.assistant import (
    bulk,
    gated_sql_query,
    replay_logged_sql,
    sql_relation_usage,
)
from tillbook.plans.assistant.bulk import run_statements, statement_id
from tillbook.plans.assistant.gate import SqlSandbox
from tillbook.sources.warehouse import Warehouse, read_table


@pytest.fixture(scope="module")
def gate(spark, odd_dir):
    spark.range(1).write.saveAsTable("secrets")
    spark.range(1).createOrReplaceGlobalTempView("orders")
    spark.range(1).createOrReplaceTempView("private")
    return SqlSandbox(spark, odd_dir)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "DROP TABLE secrets",
        "SET spark.sql.runSQLOnFiles = true",
        "EXPLAIN SELECT * FROM orders",
        "SELECT 1 FROM orders; DROP TABLE secrets",
        "WITH x AS (SELECT 1 FROM orders) INSERT INTO secrets SELECT * FROM x",
        "WITH x AS (DELETE FROM orders RETURNING *) SELECT * FROM x",
        "SELECT * INTO copied FROM orders",
        "SELECT 1 + 1",
        "WITH orders AS (SELECT 1) SELECT * FROM orders",
        "SELECT * FROM private",
        "SELECT * FROM global_temp.orders",
        "SELECT * FROM orders JOIN accounts USING (account_id)",
        "SELECT * FROM orders, secrets",
        "SELECT (SELECT max(id) FROM secrets) FROM orders",
        "WITH orders AS (SELECT * FROM secrets) SELECT * FROM orders",
        "SELECT 1 FROM orders) UNION (SELECT id FROM secrets",
        "SELECT '\\' FROM orders UNION SELECT id::text FROM secrets -- '",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home') FROM orders",
        "SELECT \"java_method\"('java.lang.System', 'getProperty', 'user.home') FROM orders",
        "SELECT TRANSFORM(status) USING 'cat' FROM orders",
    ],
)
def test_rejects_disallowed_statements(gate, spark, text):
    result_df, error = gate.submit(text)
    assert result_df is None and error.startswith("Refused: ")
    assert spark.catalog.tableExists("secrets")


def test_files_cannot_be_read_directly(gate, odd_dir):
    assert (
        gate.submit(
            f"SELECT email FROM orders, parquet.`{odd_dir}/accounts.parquet`"
        ).rows
        is None
    )


@pytest.mark.parametrize(
    "text",
    ["SELECT nothing FROM orders", "SELECT (( FROM orders", "SELECT 1 / 0 FROM orders"],
)
def test_failed_query_returns_error_message(gate, text):
    assert gate.submit(text).error.startswith("Failed: ")


def test_entry_point_raises_on_rejected_statement(spark, odd_dir):
    with pytest.raises(ValueError, match="Refused: Only a single SELECT"):
        gated_sql_query(spark, odd_dir, "TRUNCATE orders")


POSTGRES_VALUES = {
    "to_char(moment, 'yyyy-mm-dd')": "2025-01-02",
    "to_char(moment, 'FMDay, FMDD MON \"at\" HH12:MI am')": "Thursday, 2 JAN at 01:05 pm",
    "to_char(moment, 'Month')": "January  ",
    "(1999 / 100.0)::int": 20,
    "CAST(-19.5 AS bigint)": -20,
    "concat('a', NULL, 1)": "a1",
    "DATE(moment) - DATE '2024-12-30'": 3,
    "-7/2": -3,
    "100 / 3 / 4 * 4": 32,
    "'😀' || (SELECT 7 / count(*) FROM (VALUES (1), (2)) two)": "😀3",
    "7::float / 2": 3.5,
    "(SELECT sum(n::bigint) / 2 FROM (VALUES (7)) one(n))": 3.5,
    "log(100)": 2,
    "date_part('dow', moment)": 4,
    f"EXTRACT(DOW FROM {'(' * 30}moment{')' * 30})": 4,
}


@pytest.mark.parametrize("expression", POSTGRES_VALUES)
def test_expressions_follow_postgres_semantics(gate, expression):
    subquery = "SELECT TIMESTAMP '2025-01-02 13:05:00' AS moment FROM orders LIMIT 1"
    assert (
        gate.query(f"SELECT {expression} FROM ({subquery}) t").first()[0]
        == POSTGRES_VALUES[expression]
    )


@pytest.mark.parametrize(
    "expression", ["2^3", "to_char(subtotal, '999D99')", "to_char(created_at, 'IW')"]
)
def test_unsupported_expression_returns_error(gate, expression):
    assert "supported" in gate.submit(f"SELECT {expression} FROM orders").error


def test_relation_extraction_handles_comma_joins_and_ignores_comments(spark, tables):
    statements = [
        "SELECT 1 FROM orders o, accounts a WHERE o.x IN (1, 2) ORDER BY a, b",
        "/* taken from memory */ SELECT EXTRACT(HOUR FROM created_at), a IS DISTINCT FROM b FROM locations",
        'SELECT 1 FROM "orders" JOIN LATERAL (SELECT a, b FROM order_items) i ON true, unnest(x), ai_orders',
    ]
    messages = [b.message(sql, metadata={"sql": sql}) for sql in statements]
    usage = to_dicts(sql_relation_usage(spark, tables(chat_messages=messages)))
    assert {tuple(row["relations"]): row["all_offered"] for row in usage} == {
        ("accounts", "orders"): False,
        ("locations",): True,
        ("ai_orders", "order_items", "orders"): True,
    }


def test_relation_extraction_matches_duckdb_parser(spark, sample_dir, tables):
    ast_sql = f"SELECT text, lower(json_serialize_sql(text)) AS tree FROM ({plain_sql.statement('logged_statements')})"
    queries = [
        row
        for row in query_duckdb(sample_dir, ast_sql).to_pylist()
        if '"table_name"' in row["tree"]
    ]
    names = (
        [
            set(re.findall(f'"{key}":"(\\w+)"', row["tree"]))
            for key in ("table_name", "key")
        ]
        for row in queries
    )
    expected = Counter(
        tuple(sorted(relations - ctes)) for relations, ctes in names if relations - ctes
    )
    messages = [
        b.message(str(i), metadata={"sql": row["text"]})
        for i, row in enumerate(queries)
    ]
    usage = to_dicts(sql_relation_usage(spark, tables(chat_messages=messages)))
    assert {tuple(row["relations"]): row["message_count"] for row in usage} == expected


def test_replay_preserves_row_order_and_caches_results_until_table_changes(
    spark, tables, tmp_path, monkeypatch
):
    message = b.message(
        "m1", metadata={"sql": "SELECT total_amount FROM orders ORDER BY 1 DESC"}
    )
    data_dir = tables(
        pos_orders=[b.order(f"o{n}", total=n * 7 % 50) for n in range(50)],
        chat_messages=[message],
    )

    def run_replay() -> list[int]:
        replay_logged_sql(spark, data_dir, str(tmp_path))
        rows = to_dicts(
            read_table(spark, str(tmp_path), "replay_results").orderBy("row_no")
        )
        return [json.loads(row["row"])["total_amount"] for row in rows]

    assert run_replay() == list(range(49, -1, -1))
    with monkeypatch.context() as patch:
        patch.setattr(bulk, "_run", None)
        assert len(run_replay()) == 50
    Warehouse(spark, data_dir).replace(
        "pos_orders", read_table(spark, data_dir, "pos_orders").filter("subtotal < 2")
    )
    assert run_replay() == [1, 0]


def test_retries_only_transient_failures(spark, odd_dir, tmp_path, monkeypatch):
    valid_query = "SELECT count(*) AS n FROM orders"
    invalid_queries = [
        "SELECT 1 / (total_amount - 900) FROM orders",
        "SELECT absent FROM orders",
        "SELECT 1 FROM accounts",
    ]
    statements_df = spark.createDataFrame(
        [(sql,) for sql in (valid_query, *invalid_queries)], "statement string"
    )
    original_query = SqlSandbox.query
    submitted_queries = []

    def query_with_transient_failure(sandbox: SqlSandbox, sql: str):
        submitted_queries.append(sql)
        if sql != valid_query or submitted_queries.count(valid_query) > 1:
            return original_query(sandbox, sql)
        # Simulate a storage failure with a corrupt Parquet file.
        (tmp_path / "cut-off.parquet").write_text("PAR1")
        return sandbox.session.read.schema("n long").parquet(
            str(tmp_path / "cut-off.parquet")
        )

    def run_and_count_errors() -> int:
        return (
            run_statements(statements_df, odd_dir, str(tmp_path / "results"))
            .filter("error IS NOT NULL")
            .count()
        )

    monkeypatch.setattr(SqlSandbox, "query", query_with_transient_failure)
    assert [run_and_count_errors(), run_and_count_errors()] == [4, 3]
    assert Counter(submitted_queries) == {valid_query: 2} | dict.fromkeys(
        invalid_queries, 1
    )


def test_bulk_execution_matches_individual_execution(spark, gate, odd_dir, tmp_path):
    units_sql = "SELECT item_name, sum(quantity) AS units FROM ai_order_items"
    limits = ("LIMIT 1;", "limit 3", "")
    templates = [
        "SELECT count(*) AS n, sum(total_amount) AS cents FROM ai_orders WHERE location_name = '{}'",
        "SELECT item_name FROM ai_order_items WHERE location_name='{}' GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 2",
        *(
            f"{units_sql} WHERE location_name = '{{}}' GROUP BY 1 order by 2 desc, 1 {limit}"
            for limit in limits
        ),
        *(f"{units_sql} GROUP BY 1 ORDER BY 2, 1 {limit}" for limit in limits),
        *(
            f"WITH sold AS ({units_sql} GROUP BY 1) SELECT * FROM sold WHERE units > {threshold}"
            for threshold in (1, 5)
        ),
        *(
            f"WITH hidden AS (SELECT id FROM secrets) SELECT * FROM hidden WHERE id > {threshold}"
            for threshold in (1, 5)
        ),
        "SELECT name = '{}' AS same FROM locations",
        "SELECT 1 / (total_amount - 900) AS ratio FROM ai_orders WHERE location_name = '{}'",
        "SELECT id FROM secrets, orders WHERE status = '{}'",
    ]
    statements = [
        template.format(site)
        for template in templates
        for site in ("Downtown", "Smallville Mall", "O''Hare")
    ]
    statements_df = spark.createDataFrame(
        [(sql,) for sql in statements * 2], "statement string"
    )
    ids = index_by_key(
        statements_df.distinct().withColumn("id", statement_id("statement")),
        "statement",
        "id",
    )
    results = to_dicts(run_statements(statements_df, odd_dir, str(tmp_path)))
    for sql in ids:
        expected_df, error = gate.submit(sql)
        actual = [result for result in results if result["statement_id"] == ids[sql]]
        if error:
            assert [result["error"].split(":")[0] for result in actual] == [
                error.split(":")[0]
            ]
        else:
            assert to_json_multiset(
                json.loads(result["row"]) for result in actual
            ) == to_json_multiset(to_dicts(expected_df))


def test_statements_with_same_template_are_batched_and_cached(
    spark, gate, odd_dir, tmp_path, monkeypatch
):
    templates = [
        "SELECT count(*), sum(quantity) / 2 AS half FROM ai_order_items WHERE location_name = '{0}' -- or = 'Mall'",
        "SELECT item_name, count(*) AS n FROM ai_order_items WHERE location_name <> '{0}' GROUP BY 1"
        " ORDER BY n DESC, 1 LIMIT {2};",
        "SELECT order_id, metadata->>'payment_type' FROM orders WHERE created_at >= '{1}' ORDER BY 2 DESC, 1 LIMIT {2}",
    ]
    param_sets = [
        ("Downtown", "2025-01-02", 2),
        ("O''Hare", "2024-01-01", 9),
        ("", "2099-01-01", 0),
    ]
    statements = [
        template.format(*params) for template in templates for params in param_sets
    ]
    statements_df = spark.createDataFrame(
        [(sql,) for sql in statements], "statement string"
    )
    ids = index_by_key(
        statements_df.withColumn("id", statement_id("statement")), "statement", "id"
    )
    monkeypatch.setattr(bulk, "_run", None)
    results = to_dicts(
        run_statements(statements_df, odd_dir, str(tmp_path)).orderBy("row_no")
    )
    for sql in statements:
        actual = [
            json.loads(row["row"]) for row in results if row["statement_id"] == ids[sql]
        ]
        assert actual == to_dicts(gate.query(sql))
    monkeypatch.setattr(bulk, "_file_form", None)
    assert run_statements(statements_df, odd_dir, str(tmp_path)).count() == len(results)


def test_replay_distinguishes_rejected_from_failed_statements(spark, odd_dir):
    statuses = {
        row["statement"]: row["status"]
        for row in to_dicts(replay_logged_sql(spark, odd_dir))
    }
    assert statuses["SELECT 1 FROM orders_backup"] == "not_allowed"
    assert (
        statuses["SELECT a.email FROM accounts a JOIN locations l USING (account_id)"]
        == "refused"
    )
    assert statuses["SELECT 1 / (total_amount - 900) FROM orders"] == "failed"
    assert statuses["\n select name from\t`Locations`"] == "ok"
