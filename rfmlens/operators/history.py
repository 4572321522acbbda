"""Segments as they stood at past cutoffs, and how persons moved between them."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.operators.scoring import rfm_as_of, rfm_segments

_PERSON = "customer_unique_id"
DEFAULT_CUTOFF = _dt.datetime(2018, 1, 1)
DEFAULT_BEFORE = _dt.datetime(2018, 1, 1)
DEFAULT_AFTER = _dt.datetime(2018, 7, 1)


def segment_migration(
    facts: DataFrame, before=DEFAULT_BEFORE, after=DEFAULT_AFTER, score: Callable[[DataFrame], DataFrame] = rfm_segments
) -> DataFrame:
    """Per person scored at ``after``: the segment held at ``before`` (null if new) and at ``after``.

    ``score`` turns fact rows into scored persons; one that stores the metrics saves scans of the facts.
    """
    if not before < after:
        raise ValueError("before must be earlier than after")
    earlier = rfm_as_of(facts, before, score).select(_PERSON, F.col("Segment").alias("segment_before"))
    later = rfm_as_of(facts, after, score).select(_PERSON, F.col("Segment").alias("segment_after"), "Monetary")
    return later.join(earlier, _PERSON, "left").select(_PERSON, "segment_before", "segment_after", "Monetary")


def segment_transition_matrix(
    facts: DataFrame, before=DEFAULT_BEFORE, after=DEFAULT_AFTER, score: Callable[[DataFrame], DataFrame] = rfm_segments
) -> DataFrame:
    """Persons and their later Monetary per (segment before, segment after) pair."""
    return (
        segment_migration(facts, before, after, score)
        .groupBy("segment_before", "segment_after")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.sum("Monetary").cast(schemas.TOTAL_MONEY).alias("monetary_after"),
        )
    )
