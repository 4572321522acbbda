"""Readers and writers for the raw exports and the derived tables."""

from rfmlens.sources.tables import (
    RawTables,
    input_schema_report,
    read_raw_csv,
    read_raw_parquet,
    require_columns,
)

__all__ = ["RawTables", "input_schema_report", "read_raw_csv", "read_raw_parquet", "require_columns"]
