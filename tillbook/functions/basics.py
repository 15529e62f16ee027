"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def make_struct(**columns: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return F.struct(*alias_columns(**columns))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once per row however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def case_when(branches: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs; null if no condition is true."""
    (condition, value), *rest = branches
    case_expr = F.when(condition, value)
    for condition, value in rest:
        case_expr = case_expr.when(condition, value)
    return case_expr


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return case_when((condition, label) for label, condition in conditions.items())


def any_null(*columns: Column | str) -> Column:
    """Return true if any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def present(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return F.when(
        F.octet_length(text) > 0, F.col(text) if isinstance(text, str) else text
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.ifnull(text, F.lit(""))


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return F.ifnull(number, F.lit(0))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; Spark's ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)^\s+|(?<!\s)\s+\z", "")


def stable_uuid(*parts: Column | str) -> Column:
    """Generate a deterministic, name-based UUID so that task retries and repeated loads produce the same id."""
    digest = F.md5(F.to_json(F.array(*parts)))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
