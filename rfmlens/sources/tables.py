"""Raw input tables: reading by column name and checking that required columns exist."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens import schemas

# Cell text that CSV exports use for a missing value.
NULL_TOKENS = ("NA", "N/A", "NULL", "null", "None", "nan")


@dataclass(frozen=True)
class RawTables:
    """The four raw exports a refresh reads."""

    customers: DataFrame
    orders: DataFrame
    payments: DataFrame
    lines: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            schemas.CUSTOMERS: self.customers,
            schemas.ORDERS: self.orders,
            schemas.PAYMENTS: self.payments,
            schemas.LINES: self.lines,
        }


def read_raw_parquet(spark: SparkSession, folder: str) -> RawTables:
    """Read ``<folder>/<table>.parquet`` for the four raw tables."""
    return RawTables(
        *(spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in schemas.RAW_TABLES)
    )


def _typed_from_text(df: DataFrame, table: str) -> DataFrame:
    """Null out missing-value tokens, then cast every declared column by name."""
    declared = [tuple(part.strip().split(" ", 1)) for part in schemas.RAW_SCHEMAS[table].split(",")]
    out = []
    for name, dtype in declared:
        if name not in df.columns:
            continue
        text = F.col(f"`{name}`")
        cleaned = F.when(~text.isin(*NULL_TOKENS) & (text != ""), text)
        if dtype == "string":
            out.append(cleaned.alias(name))
        else:
            out.append(cleaned.try_cast(dtype).alias(name))
    extras = [F.col(f"`{c}`") for c in df.columns if c not in {n for n, _ in declared}]
    return df.select(*out, *extras)


def read_raw_csv(spark: SparkSession, paths: dict[str, str]) -> RawTables:
    """Read the four raw exports from CSV, binding columns by header name.

    Every cell is read as text (the header decides the column names, never positions), the
    missing-value tokens and empty cells become null, and declared columns are cast by name.
    A missing required column fails the read. Quoted text may hold line breaks, so one task reads
    each file; large exports should come as several files.
    """
    frames = {}
    for table in schemas.RAW_TABLES:
        df = (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("multiLine", True)
            .option("inferSchema", False)
            .option("mode", "FAILFAST")
            .option("encoding", "UTF-8")
            .csv(paths[table])
        )
        require_columns(df, table)
        frames[table] = _typed_from_text(df, table)
    return RawTables(*(frames[name] for name in schemas.RAW_TABLES))


def input_schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column a refresh names: whether it is required and whether it is present."""
    rows = []
    for table, columns in schemas.INPUT_COLUMNS.items():
        present = set(tables[table].columns) if table in tables else set()
        for column, required in columns:
            rows.append((table, column, required, column in present))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, required boolean, present boolean"
    )


class MissingColumnError(ValueError):
    """A raw input lacks a column the refresh cannot do without."""


def require_columns(df: DataFrame, table: str) -> None:
    """Fail when ``df`` lacks a column the refresh requires for ``table``."""
    missing = [c for c, required in schemas.INPUT_COLUMNS[table] if required and c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")


def require_all(raw: RawTables) -> None:
    """Check every raw input before a refresh starts any work."""
    for table, df in raw.as_dict().items():
        require_columns(df, table)
