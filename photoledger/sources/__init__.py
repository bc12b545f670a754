"""Readers for the crawl snapshot and the stored tables, and the versioned table store."""

from photoledger.sources.snapshot import (
    archive_months,
    latest_pages,
    read_blob_files,
    read_blobs,
    read_pages,
    read_table,
    table_path,
)
from photoledger.sources.store import TableStore

__all__ = [
    "TableStore",
    "archive_months",
    "latest_pages",
    "read_blob_files",
    "read_blobs",
    "read_pages",
    "read_table",
    "table_path",
]
