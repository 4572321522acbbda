"""Keyed upserts: reduce rows to one version per key, newest or earliest winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_per_key(df: DataFrame, key: str, order: str, keep: str = "max", columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest (``keep='max'``) or least ``order`` value.

    Rows equal in key and order must be identical copies. A hash aggregate of ``max_by`` /
    ``min_by`` over a struct of the row: map tasks reduce before the shuffle, so a key with
    many versions never reaches one task whole.
    """
    cols = list(columns or df.columns)
    payload = F.struct(*[F.col(f"`{c}`") for c in cols if c != key])
    pick = F.max_by if keep == "max" else F.min_by
    reduced = df.groupBy(key).agg(pick(payload, F.col(order)).alias("_row"))
    return reduced.select(key, *[F.col(f"_row.`{c}`").alias(c) for c in cols if c != key])


def merge_versions(current: DataFrame | None, batch: DataFrame, key: str, order: str, keep: str = "max") -> DataFrame:
    """The stored table after upserting ``batch`` by ``key``, the winning version by ``order``.

    Because the winner is a max (or min) over all versions ever seen, applying batches in any
    order or split gives the same table.
    """
    rows = batch if current is None else current.unionByName(batch)
    return pick_per_key(rows, key, order, keep, columns=batch.columns)
