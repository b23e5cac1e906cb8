"""Readers and writers: landed tables, CSV extracts, NDJSON documents."""

from mergeline.sources.csv_extracts import read_csv_extract
from mergeline.sources.ndjson import publish_lines, read_lines
from mergeline.sources.tables import (
    ADDRESSES,
    FEED_SCHEMAS,
    IDENTIFIERS,
    OPTOUTS,
    PATIENTS,
    REVIEWS,
    SOURCE_LABELS,
    Feeds,
    read_feeds,
    read_table,
    table_path,
)

__all__ = [
    "ADDRESSES",
    "FEED_SCHEMAS",
    "IDENTIFIERS",
    "OPTOUTS",
    "PATIENTS",
    "REVIEWS",
    "SOURCE_LABELS",
    "Feeds",
    "publish_lines",
    "read_csv_extract",
    "read_feeds",
    "read_lines",
    "read_table",
    "table_path",
]
