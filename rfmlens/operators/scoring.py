"""Recency, frequency and monetary metrics, quartile scores and segments."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import to_cents, whole_days_between
from rfmlens.operators.quantiles import approx_quantiles, exact_quantiles

METRICS = ("Recency", "Frequency", "Monetary")
_PERSON = "customer_unique_id"


def snapshot(facts: DataFrame) -> DataFrame:
    """One row: the latest purchase time of all fact rows (persons or not) plus 24 hours."""
    return facts.agg(
        (F.max(schemas.PURCHASE_TS) + F.expr("INTERVAL 1 DAY")).alias("snapshot")
    )


def rfm_metrics(facts: DataFrame) -> DataFrame:
    """Per person: whole days since the last purchase, fact rows, and money paid.

    The snapshot is taken over every fact row before the rows without a person are dropped.
    The per-person aggregate combines map-side, so the hot guest person costs one row per map
    task in the shuffle. The one-row snapshot is broadcast to the aggregated rows.
    """
    per_person = (
        facts.where(F.col(_PERSON).isNotNull())
        .groupBy(_PERSON)
        .agg(
            F.max(schemas.PURCHASE_TS).alias("_last"),
            F.count("order_id").alias("Frequency"),
            F.sum("payment_value").cast(schemas.MONEY).alias("Monetary"),
        )
    )
    return per_person.crossJoin(F.broadcast(snapshot(facts))).select(
        _PERSON,
        whole_days_between("snapshot", "_last").alias("Recency"),
        "Frequency",
        "Monetary",
    )


def _metric_values(metrics: DataFrame) -> DataFrame:
    """The three metrics as whole numbers: days, rows and cents."""
    return metrics.select(
        F.col("Recency"), F.col("Frequency"), to_cents("Monetary").alias("Monetary")
    )


def quartile_table(metrics: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Three rows ``(metric, q25, q50, q75)``; Monetary in currency units.

    Metrics without values still get a row, with null quartiles.
    """
    values = _metric_values(metrics)
    return quartile_rows(exact_quantiles(values, METRICS) if exact else approx_quantiles(values, METRICS, accuracy=accuracy))


def quartile_rows(long: DataFrame) -> DataFrame:
    """Quartiles ``(metric, p, value)``, with money in cents, as the rows of :func:`quartile_table`."""
    wide = long.groupBy("metric").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
          for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))]
    )
    names = long.sparkSession.createDataFrame([(m, i) for i, m in enumerate(METRICS)], "metric string, _pos int")
    scale = F.when(F.col("metric") == "Monetary", F.lit(100.0)).otherwise(F.lit(1.0))
    return (
        names.join(wide, "metric", "left")
        .select(
            "metric",
            "_pos",
            *[(F.col(q) / scale).alias(q) for q in ("q25", "q50", "q75")],
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def _thresholds(values: DataFrame, exact: bool, accuracy: int) -> DataFrame:
    """One row of nine thresholds; Monetary thresholds in cents."""
    long = (
        exact_quantiles(values, METRICS)
        if exact
        else approx_quantiles(values, METRICS, accuracy=accuracy)
    )
    cols = []
    for metric, tag in (("Recency", "r"), ("Frequency", "f"), ("Monetary", "m")):
        for i, p in enumerate((0.25, 0.5, 0.75), start=1):
            cols.append(
                F.max(F.when((F.col("metric") == metric) & (F.col("p") == p), F.col("value"))).alias(f"{tag}q{i}")
            )
    return long.agg(*cols)


def recency_score(x: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """Lower recency is better: <= Q1 gives 4, <= Q2 gives 3, <= Q3 gives 2, otherwise 1."""
    return F.when(x <= q1, 4).when(x <= q2, 3).when(x <= q3, 2).otherwise(1)


def value_score(x: Column, q1: Column, q2: Column, q3: Column) -> Column:
    """Higher is better: <= Q1 gives 1, <= Q2 gives 2, <= Q3 gives 3, otherwise 4."""
    return F.when(x <= q1, 1).when(x <= q2, 2).when(x <= q3, 3).otherwise(4)


def segment_label(r: Column, f: Column, m: Column) -> Column:
    """The first matching segment rule, in priority order."""
    vip, bargain, new, one_time, at_risk, other = schemas.SEGMENTS
    return (
        F.when((r >= 3) & (f >= 3) & (m >= 3), vip)
        .when((f >= 3) & (m <= 2), bargain)
        .when((r == 4) & (f <= 2), new)
        .when((f == 1) & (m >= 3), one_time)
        .when((r <= 2) & (f <= 2), at_risk)
        .otherwise(other)
    )


def score_with_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Score every person against one broadcast row of nine thresholds and label a segment."""
    cents = to_cents("Monetary")
    scored = metrics.crossJoin(F.broadcast(thresholds)).select(
        _PERSON,
        "Recency",
        "Frequency",
        "Monetary",
        recency_score(F.col("Recency"), F.col("rq1"), F.col("rq2"), F.col("rq3")).alias("R_Score"),
        value_score(F.col("Frequency"), F.col("fq1"), F.col("fq2"), F.col("fq3")).alias("F_Score"),
        value_score(cents, F.col("mq1"), F.col("mq2"), F.col("mq3")).alias("M_Score"),
    )
    return scored.select(
        *[F.col(c) for c in (_PERSON, "Recency", "Frequency", "Monetary", "R_Score", "F_Score", "M_Score")],
        F.concat(
            F.col("R_Score").cast("string"), F.col("F_Score").cast("string"), F.col("M_Score").cast("string")
        ).alias("RFM_Score"),
        segment_label(F.col("R_Score"), F.col("F_Score"), F.col("M_Score")).alias("Segment"),
    )


def score_customers(metrics: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Quartiles over all persons, then scores, the three-digit code and the segment."""
    return score_with_thresholds(metrics, _thresholds(_metric_values(metrics), exact, accuracy))


def rfm_segments(facts: DataFrame, exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Order facts to scored, segmented persons."""
    return score_customers(rfm_metrics(facts), exact=exact, accuracy=accuracy)


def wallclock_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ISO text, independent of the session zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def rfm_as_of(facts: DataFrame, cutoff, score: Callable[[DataFrame], DataFrame] = rfm_segments) -> DataFrame:
    """Score persons on the fact rows purchased strictly before ``cutoff`` only."""
    before = facts.where(F.col(schemas.PURCHASE_TS) < wallclock_literal(cutoff))
    return score(before)
