"""Readers and writers for line files, Parquet folders, catalog tables and JDBC tables."""

from msgstats.sources.tables import (
    TableRef,
    checkpoint_dir,
    read_lines,
    read_table,
    spread,
    table_exists,
    write_table,
)

__all__ = [
    "TableRef",
    "checkpoint_dir",
    "read_lines",
    "read_table",
    "spread",
    "table_exists",
    "write_table",
]
