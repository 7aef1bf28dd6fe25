"""Readers and writers for the tables the library consumes and produces."""

from pagewise.sources.tables import (
    check_feature_columns,
    read_feature_csv,
    read_table,
    read_tables,
    write_feature_csv,
)

__all__ = [
    "check_feature_columns",
    "read_feature_csv",
    "read_table",
    "read_tables",
    "write_feature_csv",
]
