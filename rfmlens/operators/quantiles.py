"""Exact and approximate quantiles of integer metrics, computed without a single-task merge.

Spark's ``percentile`` aggregate merges one value-to-count map in a single task, which fails
once a metric (such as money in cents) has a distinct value per person. The exact method here
keeps every task's work bounded whatever the row count:

1. count rows per distinct ``(metric, value)`` (hash aggregate with map-side combine);
2. map each value to an order-preserving bucket: values of up to five digits are their own
   bucket, longer ones share a bucket with the values that agree in length and first five
   digits, so a metric has at most 90,000 buckets for each further digit; prefix-sum the bucket
   totals per metric with one window;
3. keep the buckets holding the ranks ``floor((n - 1) p)`` and ``ceil((n - 1) p)``;
4. rank the distinct values inside those few buckets only, and interpolate linearly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = (0.25, 0.5, 0.75)
_VALUE = "decimal(28,0)"
_EXACT_DIGITS = 5


def _long_values(df: DataFrame, metrics: Sequence[str], *more: Column) -> DataFrame:
    """Unpivot ``metrics`` into ``(metric, v)`` rows, dropping nulls. More columns go along."""
    stacked = df.select(
        *more,
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast(_VALUE).alias("v")) for m in metrics])
        ).alias("_mv")
    )
    return stacked.select("_mv.metric", "_mv.v", *stacked.columns[:-1]).where(F.col("v").isNotNull())


def bucket_of(v: Column) -> Column:
    """An order-preserving bucket id of an integer: ``a < b`` implies ``bucket(a) <= bucket(b)``.

    A value from 0 to 99,999 is its own bucket. A longer one is in the block of all integers that
    share its length and its first five digits. Negative values mirror the others below zero.
    """
    digits = F.when(v >= 0, v).otherwise(-v - 1).cast("string")
    beyond = F.length(digits) - _EXACT_DIGITS
    top = F.substring(digits, 1, _EXACT_DIGITS).cast("bigint")
    block = F.when(beyond <= 0, top).otherwise(top + beyond * 9 * 10 ** (_EXACT_DIGITS - 1))
    return F.when(v >= 0, block).otherwise(-block - 1)


def count_values(df: DataFrame, metrics: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Rows per value of each metric, with the value's bucket: ``(metric, v, cnt, c)``.

    A ``weight`` per row adds up instead of the rows themselves.
    """
    weight = F.lit(1) if weight is None else weight
    counts = _long_values(df, metrics, weight.alias("_weight")).groupBy("metric", "v").agg(F.sum("_weight").alias("cnt"))
    return counts.withColumn("c", bucket_of(F.col("v")))


def buckets_at_quantiles(coarse: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """The buckets that hold the wanted ranks, from the ``bc`` rows of each ``(metric, c)``.

    Returns ``(metric, c, start, n, ranks)``, at most two rows for each metric and probability.
    """
    per_metric = Window.partitionBy("metric")
    running = per_metric.orderBy("c").rowsBetween(Window.unboundedPreceding, 0)
    coarse = (
        coarse.withColumn("end", F.sum("bc").over(running))
        .withColumn("n", F.sum("bc").over(per_metric))
        .withColumn("start", F.col("end") - F.col("bc"))
    )
    wanted = F.array(
        *[F.floor((F.col("n") - 1) * F.lit(p)).cast("bigint") for p in probabilities],
        *[F.ceil((F.col("n") - 1) * F.lit(p)).cast("bigint") for p in probabilities],
    )
    return (
        coarse.select("metric", "c", "start", "end", "n", F.explode(F.array_distinct(wanted)).alias("rank"))
        .where((F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end")))
        .groupBy("metric", "c", "start", "n")
        .agg(F.collect_list("rank").alias("ranks"))
    )


def values_at_ranks(counts: DataFrame, hit: DataFrame) -> DataFrame:
    """Rank the values inside the chosen buckets: ``(metric, n, at)``, with a map from rank to value."""
    inside = counts.join(F.broadcast(hit), ["metric", "c"])
    by_value = Window.partitionBy("metric", "c").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    inside = inside.withColumn("v_end", F.col("start") + F.sum("cnt").over(by_value)).withColumn(
        "v_start", F.col("v_end") - F.col("cnt")
    )
    return (
        inside.select("metric", "n", "v", "v_start", "v_end", F.explode("ranks").alias("rank"))
        .where((F.col("rank") >= F.col("v_start")) & (F.col("rank") < F.col("v_end")))
        .groupBy("metric", "n")
        .agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at"))
    )


def interpolate(located: DataFrame, probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """``(metric, p, value)`` from the values at the neighbouring ranks of each probability."""
    h = (F.col("n") - 1) * F.col("p")
    lo = F.floor(h).cast("bigint")
    hi = F.ceil(h).cast("bigint")
    v_lo, v_hi = F.element_at("at", lo), F.element_at("at", hi)
    between = (h - lo).cast("decimal(7,6)")
    return located.select("metric", "n", "at", F.explode(F.array(*[F.lit(p) for p in probabilities])).alias("p")).select(
        "metric", "p", (v_lo + between * (v_hi - v_lo)).cast("decimal(38,6)").alias("value")
    )


def exact_quantiles(df: DataFrame, metrics: Sequence[str], probabilities: Sequence[float] = QUARTILES) -> DataFrame:
    """Exact linear-interpolation percentiles of integer columns, whole decimals included.

    Returns ``(metric, p, value)``: for ``n`` non-null values sorted ascending and
    ``h = (n - 1) p``, ``value = v[floor h] + (h - floor h) (v[ceil h] - v[floor h])``.
    ``value`` is a decimal with six places, exact for quartiles of any size. Metrics without
    values get no rows.
    """
    probs = [float(p) for p in probabilities]
    counts = count_values(df, metrics)
    hit = buckets_at_quantiles(counts.groupBy("metric", "c").agg(F.sum("cnt").alias("bc")), probs)
    return interpolate(values_at_ranks(counts, hit), probs)


def approx_quantiles(
    df: DataFrame,
    metrics: Sequence[str],
    probabilities: Sequence[float] = QUARTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Percentiles from Spark's mergeable quantile sketch, rank error at most ``n / accuracy``.

    Each returned value is one of the metric's own values. Returns ``(metric, p, value)``.
    """
    values = _long_values(df, metrics)
    probs = [float(p) for p in probabilities]
    sketched = values.groupBy("metric").agg(
        F.percentile_approx("v", probs, accuracy).alias("qs")
    )
    return sketched.select(
        "metric",
        F.posexplode("qs").alias("i", "value"),
    ).select(
        "metric",
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"),
    )
