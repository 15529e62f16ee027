"""Parse export files into location, order and payment entities."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.basics import (
    first_matching_label,
    null_to_zero,
    present,
    make_struct,
    evaluate_once,
)
from tillbook.functions.json_values import TEXT, parse_json_object
from tillbook.model import ENTITY_KEY, ENTITY_TYPES, SOURCES, TABLE_SCHEMAS
from tillbook.operators.rows import with_parsed_columns
from tillbook.sources.channels import dispatch_by_channel
from tillbook.sources.channels.layout import Channel

ARRIVAL_ORDER = ["created_at", "file_id", "element_no"]

# From the end of the previous match, consume strings, integers and punctuation, then a number with a fraction or exponent.
_NEXT_FRACTIONAL_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
)
_NUMBER_SENTINEL = "number-5c1f0e7a9b3d4e62:"


@cache
def _id_arrays(channel: Channel) -> Column:
    """Return the entity type and element ids of each of the channel's arrays, or null if the file is malformed."""

    def extract_ids(document: Column) -> Column:
        arrays = (
            make_struct(
                entity_type=F.lit(a.entity_type), ids=document[a.key][a.id_field]
            )
            for a in channel.entity_arrays
        )
        return F.when(document.isNotNull(), F.array(*arrays))

    return evaluate_once(
        parse_json_object(
            "body",
            {array.key: [{array.id_field: TEXT}] for array in channel.entity_arrays},
        ),
        extract_ids,
    )


@cache
def _text_arrays(channel: Channel) -> Column:
    """Return the elements of the channel's entity arrays as JSON strings.

    Spark parses fractional numbers as doubles, so they are temporarily quoted with a sentinel to preserve precision.
    """
    keys = [array.key for array in channel.entity_arrays]
    encoded_body = F.regexp_replace(
        "body", _NEXT_FRACTIONAL_NUMBER_PATTERN, f'$1"{_NUMBER_SENTINEL}$2"'
    )
    parsed_body = F.from_json(
        encoded_body, ",".join(f"{key} array<string>" for key in keys)
    )

    def restore_numbers(element: Column) -> Column:
        return F.regexp_replace(element, f'"{_NUMBER_SENTINEL}([^"]*)"', "$1")

    return evaluate_once(
        parsed_body,
        lambda document: F.array(
            *(F.transform(document[key], restore_numbers) for key in keys)
        ),
    )


def parse_feed_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its entity ``arrays`` and ``texts``, or its ``body`` and failure ``reason``."""
    is_malformed = F.col("arrays").isNull()
    reason = first_matching_label(
        {
            "unknown_source": ~F.col("source_name").isin(*SOURCES),
            "empty": is_malformed & ~F.col("body").rlike(r"\S"),
            "malformed": is_malformed,
        }
    )
    return with_parsed_columns(
        files, arrays=dispatch_by_channel(_id_arrays)
    ).withColumns(
        {
            "reason": reason,
            "texts": F.when(~is_malformed, dispatch_by_channel(_text_arrays)),
            "longest_array": null_to_zero(
                F.array_max(F.transform("arrays.ids", F.array_size))
            ),
            "body": F.when(is_malformed, F.col("body")),
        }
    )


def get_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the files that could not be parsed and should be quarantined."""
    return parsed_files.filter(F.col("reason").isNotNull()).select(
        *TABLE_SCHEMAS["unreadable_files"]
    )


def explode_entities(parsed_files: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed files into one row per entity occurrence, dropping elements without an id."""
    file_columns = ["source_name", "created_at", "file_id", *extra_columns]
    elements = F.arrays_zip(
        F.col("arrays.ids").alias("source_entity_id"), F.col("texts").alias("data")
    )
    return (
        parsed_files.withColumnRenamed("arrived_at", "created_at")
        .select(*file_columns, F.inline(F.arrays_zip("arrays", "texts")))
        .select(
            *file_columns,
            "arrays.entity_type",
            F.posexplode(elements).alias("position", "element"),
        )
        .select("*", "element.*", (F.col("position") + 1).alias("element_no"))
        .filter(F.col("source_entity_id") != "")
        .select(*ENTITY_KEY, *ARRIVAL_ORDER, "data", *extra_columns)
    )


def summarize_feed_files(files: DataFrame) -> DataFrame:
    """Count files, unreadable files, entities of each type and elements without an id, per known source."""
    valid_id_count = F.array_size(
        F.filter("array.ids", lambda entity_id: present(entity_id).isNotNull())
    )
    arrays = (
        with_parsed_columns(
            files.filter(F.col("source_name").isin(*SOURCES)),
            arrays=dispatch_by_channel(_id_arrays),
        )
        .select("source_name", F.posexplode_outer("arrays").alias("position", "array"))
        .withColumn("identified", valid_id_count)
    )
    return arrays.groupBy("source_name").agg(
        F.count_if(null_to_zero("position") == 0).alias("file_count"),
        F.count_if(F.isnull("position")).alias("unreadable_files"),
        *(
            F.sum(
                F.when(F.col("array.entity_type") == entity_type, F.col("identified"))
            ).alias(f"{entity_type}_count")
            for entity_type in ENTITY_TYPES
        ),
        F.sum(F.array_size("array.ids") - F.col("identified")).alias("dropped_count"),
    )
