"""Order-insensitive comparison of Spark results with expected DuckDB statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from rfmlens import schemas


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for table in schemas.RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, table)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("d", Decimal(v).normalize())
    return ("v", v)


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, con, statement: str):
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.sql(statement)
    want_cols = list(rel.columns)
    want = rel.fetchall()
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols], (got_cols, want_cols)
    assert len(got) == len(want), (len(got), len(want))
    g, w = normalised(got), normalised(want)
    for a, b in zip(g, w):
        assert a == b, (a, b)
