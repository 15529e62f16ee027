"""Ingest export files into the raw table, which stores every document as received."""

from tillbook.plans.extract.jobs import (
    extract_all_sources,
    extract_counts,
    raw_upsert,
    unreadable_feed_files,
)

__all__ = [
    "extract_all_sources",
    "extract_counts",
    "raw_upsert",
    "unreadable_feed_files",
]
