"""Data profiling of raw and derived tables: nulls, duplicates, types and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _quoted(name: str):
    return F.col(f"`{name}`")


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: how many of its rows hold null there.

    Each table is one scan with one aggregate of per-column ``count_if``; the unpivot runs on
    the single result row.
    """
    parts = []
    for table, df in tables.items():
        counts = df.agg(*[F.count_if(_quoted(c).isNull()).alias(c) for c in df.columns])
        parts.append(
            counts.select(
                F.explode(
                    F.array(
                        *[
                            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("null_count"))
                            for c in df.columns
                        ]
                    )
                ).alias("_c")
            ).select(F.lit(table).alias("table_name"), "_c.column_name", "_c.null_count")
        )
    return _union_all(parts)


def duplicate_count(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, rows minus distinct rows over every column, nulls equal to nulls.

    The grouping over all columns combines copies map-side, so a heavily repeated row is one
    row per map task in the shuffle.
    """
    parts = []
    for table, df in tables.items():
        groups = df.groupBy(*[_quoted(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(
            groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("duplicates")).select(
                F.lit(table).alias("table_name"), "duplicates"
            )
        )
    return _union_all(parts)


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: its type name, the table's row count and the non-null count."""
    parts = []
    for table, df in tables.items():
        types = dict(df.dtypes)
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(_quoted(c)).alias(c) for c in df.columns])
        parts.append(
            counts.select(
                "_rows",
                F.explode(
                    F.array(
                        *[
                            F.struct(
                                F.lit(c).alias("column_name"),
                                F.lit(types[c]).alias("data_type"),
                                F.col(f"`{c}`").alias("non_null"),
                            )
                            for c in df.columns
                        ]
                    )
                ).alias("_c"),
            ).select(
                F.lit(table).alias("table_name"),
                "_c.column_name",
                "_c.data_type",
                F.col("_rows").alias("row_count"),
                F.col("_c.non_null").cast("bigint").alias("non_null"),
            )
        )
    return _union_all(parts)


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` rows when sorted by every column ascending, nulls first.

    Plans as a distributed top-k: each task keeps its first rows, one task merges them.
    """
    return df.orderBy(*[_quoted(c).asc_nulls_first() for c in df.columns]).limit(rows)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct exact values of ``column`` (null included) in ascending order, nulls first."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def value_counts(df: DataFrame, column: str, count_name: str = "row_count") -> DataFrame:
    """Rows per distinct exact value of ``column``, null as its own value."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def distinct_estimate(column: str) -> Column:
    """Estimated distinct non-null values, from a sketch of 2^15 counters (0.6% standard error)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, 15)).cast("bigint")


def distinct_persons_estimate(customers_clean_or_raw: DataFrame, column: str = "customer_unique_id") -> DataFrame:
    """Approximate distinct non-null values of ``column``; see :func:`distinct_estimate`."""
    return customers_clean_or_raw.agg(
        distinct_estimate(column).alias("persons_estimate")
    )


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
