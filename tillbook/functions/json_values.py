"""Strict JSON parsing.

The fields to parse are given as a schema that mirrors the document: a dict for an object, a
single-element list for an array, and a ``LeafType`` or a Spark type name for anything else.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks a value that is present but is not a JSON integer, such as "12" or 12.0. See ``integer``.
_INVALID_INTEGER_SENTINEL = -(2**63)


class LeafType(NamedTuple):
    """A strictly typed field: its Spark type and the SQL template that extracts it from the variant ``{0}``."""

    kind: str
    from_variant: str


def _strict_leaf_type(spark_type: str, fallback_sql: str = "NULL") -> LeafType:
    return LeafType(
        spark_type,
        f"IF(schema_of_variant({{0}}) = '{spark_type}', {{0}}::{spark_type}, {fallback_sql})",
    )


TEXT = "string"
VARIANT = "variant"
BOOLEAN = _strict_leaf_type("BOOLEAN")
INTEGER = _strict_leaf_type(
    "BIGINT", f"IF({{0}}::string IS NOT NULL, {_INVALID_INTEGER_SENTINEL}, NULL)"
)
# An integer field that treats an empty string as missing.
AMOUNT = _strict_leaf_type(
    "BIGINT", f"IF({{0}}::string <> '', {_INVALID_INTEGER_SENTINEL}, NULL)"
)

type Shape = str | LeafType | list[Shape] | dict[str, Shape]

_END_MARKER = "end_of_text"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"


def merge_schemas(*schemas: Shape) -> Shape:
    """Recursively merge schemas into one containing the union of their fields."""
    if isinstance(schemas[0], dict):
        keys = dict.fromkeys(key for schema in schemas for key in schema)
        return {
            key: merge_schemas(*(schema[key] for schema in schemas if key in schema))
            for key in keys
        }
    if isinstance(schemas[0], list):
        return [merge_schemas(*(element for (element,) in schemas))]
    return schemas[0]


def _to_spark_type(schema: Shape, leaf_override: str | None = None) -> str:
    if isinstance(schema, dict):
        return f"struct<{','.join(f'`{key}`:{_to_spark_type(value, leaf_override)}' for key, value in schema.items())}>"
    if isinstance(schema, list):
        return f"array<{_to_spark_type(schema[0], leaf_override)}>"
    return (leaf_override or schema.kind) if isinstance(schema, LeafType) else schema


def _cast_leaves_sql(expr: str, schema: Shape) -> str:
    """Build SQL that casts the variant leaves of ``expr`` to the types declared in ``schema``."""
    if _to_spark_type(schema, VARIANT) == _to_spark_type(schema):
        return expr
    if isinstance(schema, dict):
        fields = ", ".join(
            f"{_cast_leaves_sql(f'{expr}.{key}', field)} AS {key}"
            for key, field in schema.items()
        )
        return f"IF({expr} IS NULL, NULL, struct({fields}))"
    if isinstance(schema, list):
        return f"transform({expr}, element -> {_cast_leaves_sql('element', schema[0])})"
    return schema.from_variant.format(expr)


def _append_end_marker_sql(column: str) -> str:
    """Wrap the JSON in an array with an end marker, because Spark's parsers ignore anything after the first value."""
    return f"""concat('{{"pair":[', {column}, ',{{"{_END_MARKER}":{{}}}}]}}')"""


def _reject_trailing_content(pairs_sql: str) -> Column:
    """Extract the value from ``[[value, end marker]]``; return null if trailing content displaced the marker."""
    return F.expr(
        f"transform({pairs_sql}, pair -> IF(get(pair, 1)['{_END_MARKER}'] IS NULL, NULL, pair[0]))[0]"
    )


def parse_json_object(column: str, schema: dict[str, Shape]) -> Column:
    """Parse a string column into a struct with at least the schema's fields; null unless it is exactly one JSON object.

    Keys are case-sensitive, unknown keys are ignored, and fields with the wrong structure are null.
    ``from_json`` is fast, but cannot distinguish a type mismatch from a truncated document. The few
    records it flags as corrupt fall back to the variant parser, which can.
    """
    pair_schema = [{**schema, _END_MARKER: TEXT}]
    fast_path_sql = f"from_json({_append_end_marker_sql(column)}, 'pair {_to_spark_type(pair_schema)}, unread string', {_STRICT_JSON_OPTIONS})"
    fallback_sql = f"try_variant_get(try_parse_json(quick.unread), '$.pair', '{_to_spark_type(pair_schema, VARIANT)}')"
    result_sql = f"IF(quick.unread IS NULL, quick.pair, {_cast_leaves_sql(fallback_sql, pair_schema)})"
    return _reject_trailing_content(
        f"transform(array({fast_path_sql}), quick -> {result_sql})"
    )


def parse_json_map(column: str, value_type: str = VARIANT) -> Column:
    """Like ``parse_json_object``, but map each top-level key to its last value, as a variant, string or map."""
    parse_sql = f"try_parse_json({_append_end_marker_sql(column)})"
    return _reject_trailing_content(
        f"array(try_variant_get({parse_sql}, '$.pair', 'array<map<string,{value_type}>>'))"
    )


def integer(leaf: Column) -> Column:
    """Return the value of an ``INTEGER`` or ``AMOUNT`` leaf, or null if it is missing or not a JSON integer.

    Do not use the raw leaf as a number: it is null only when missing, and holds a sentinel when invalid.
    """
    return F.when(leaf != _INVALID_INTEGER_SENTINEL, leaf)


def integer_or_zero(leaf: Column) -> Column:
    """Like ``integer``, but return 0 for a missing value."""
    return integer(F.ifnull(leaf, F.lit(0)))


def string(value: Column) -> Column:
    """Extract a JSON string from a ``VARIANT``; return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a ``VARIANT``: object, array, null, string, boolean or number."""
    variant_schema = F.schema_of_variant(value)
    return (
        F.when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(F.is_variant_null(value), "null")
        .when(variant_schema == "STRING", "string")
        .when(variant_schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )
