"""Select entity versions from the raw table and parse their JSON documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import parse_json_object, merge_schemas
from tillbook.model import ENTITY_KEY, SOURCES
from tillbook.operators.merging import latest_per_key
from tillbook.operators.rows import with_columns_evaluated_once, with_parsed_columns
from tillbook.sources.channels import CHANNELS, dispatch_by_channel

VERSION_ORDER = ["landed_at", "raw_id"]


def all_versions(raw: DataFrame, *entity_types: str) -> DataFrame:
    """Return all raw rows of the given entity types, with ``created_at`` renamed to ``landed_at``."""
    filtered = raw.filter(F.col("entity_type").isin(*entity_types))
    return filtered.select(
        *ENTITY_KEY, F.col("created_at").alias("landed_at"), "raw_id", "data"
    )


def latest_versions(raw: DataFrame, *entity_types: str) -> DataFrame:
    """Return the most recently ingested row for each entity, dropping older versions before parsing.

    For a single entity type, rows are grouped by source and id only, so a downstream join on those
    keys does not shuffle the documents again.
    """
    keys = ENTITY_KEY if len(entity_types) > 1 else ["source_name", "source_entity_id"]
    return latest_per_key(all_versions(raw, *entity_types), keys, VERSION_ORDER)


def parse_document_parts(
    versions: DataFrame, *parts: str, sources: Sequence[str] = SOURCES
) -> DataFrame:
    """Parse each document once with its channel's schema and add a column for each requested ``Channel`` part.

    If a document cannot be parsed, ``unreadable`` holds the reason: 'malformed' or 'unknown_source'.
    """

    def parse_document(source: str) -> Column:
        schema = merge_schemas(
            *(getattr(CHANNELS[source], part).shape for part in parts)
        )
        return F.when(F.col("source_name") == source, parse_json_object("data", schema))

    def extract_part(part: str) -> Column:
        return dispatch_by_channel(
            lambda channel: getattr(channel, part).of(channel.name), sources
        )

    parse_error = dispatch_by_channel(
        lambda channel: F.when(F.isnull(channel.name), "malformed"), sources
    )
    parsed = with_parsed_columns(
        versions, **{source: parse_document(source) for source in sources}
    )
    extracted = with_columns_evaluated_once(
        parsed,
        unreadable=parse_error.otherwise("unknown_source"),
        **{part: extract_part(part) for part in parts}
    )
    return extracted.drop(*sources)
