"""What the entry points return, stated a second time in plain SQL for DuckDB.

The statements lie in a ``sql`` folder beside the code that they describe, and the tests hold the two
against each other. A line ``-- uses: a, b`` makes the statements ``a`` and ``b`` available as tables,
and ``a as pos_orders`` lets ``a`` stand in for a stored table in all that follow it.
"""

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("**/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> dict[str, str]:
    """By table name, the statements that one builds on, each after those that it builds on itself."""
    tables: dict[str, str] = {}
    for line in _USES_DIRECTIVE_PATTERN.findall(_load_sql_files()[name]):
        for use in line.split(", "):
            used, _, table = use.partition(" as ")
            tables |= {
                **_resolve_dependencies(used),
                table or used: _load_sql_files()[used],
            }
    return tables


def has_statement(name: str) -> bool:
    """False for estimates, models and free-form answers, which SQL cannot state."""
    return name in _load_sql_files()


def statement(name: str) -> str:
    """One self-contained statement over the stored tables."""
    tables = ",\n".join(
        f"{table} AS MATERIALIZED (\n{text})"
        for table, text in _resolve_dependencies(name).items()
    )
    return (
        f"WITH {tables}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if tables
        else _load_sql_files()[name]
    )
