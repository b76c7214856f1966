"""Readers for tables, file sets, lookups and message streams."""

from strata.sources.files import (
    read_table,
    scan_by_keyword,
    scan_lookup_csv,
    scan_parquet,
    scan_table,
    select_files,
    keyword_filter,
)

__all__ = [
    "keyword_filter",
    "read_table",
    "scan_by_keyword",
    "scan_lookup_csv",
    "scan_parquet",
    "scan_table",
    "select_files",
]
