"""Dashboard filters and the cohort of scored persons they choose."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.filters import ReportFilter

_PERSON = "customer_unique_id"


def filter_segments(rfm: DataFrame, segments=None) -> DataFrame:
    """Scored persons in the chosen segments; ``None`` keeps all, an empty list keeps none."""
    if segments is None:
        return rfm
    labels = list(segments)
    if not labels:
        return rfm.limit(0)
    return rfm.where(F.col("Segment").isin(*labels))


def filter_states(facts: DataFrame, states=()) -> DataFrame:
    """Fact rows whose state is one listed exactly; ``None`` in the list selects null states.

    An empty list keeps every row.
    """
    wanted = list(states or ())
    if not wanted:
        return facts
    named = [s for s in wanted if s is not None]
    state = F.col("customer_state")
    cond = state.isin(*named) if named else F.lit(False)
    if any(s is None for s in wanted):
        cond = cond | state.isNull()
    return facts.where(cond)


def filter_dates(facts: DataFrame, start=None, end=None) -> DataFrame:
    """Fact rows whose purchase calendar date lies in ``[start, end]``; null times never pass.

    Written as a comparison of the timestamp with the bounds' midnights so the predicate
    reaches a Parquet scan of a stored fact table as a range filter. When the facts carry the
    ``purchase_month`` partition column (see :func:`with_purchase_month`), the bounds are also
    applied to it, so a scan of a month-partitioned table skips whole partitions.
    """
    ts = F.col(schemas.PURCHASE_TS)
    cond = ts.isNotNull()
    month = F.col(PURCHASE_MONTH) if PURCHASE_MONTH in facts.columns else None
    if start is not None:
        first = F.lit(start).cast("date")
        cond = cond & (ts >= first.cast("timestamp_ntz"))
        if month is not None:
            cond = cond & (month >= F.trunc(first, "month"))
    if end is not None:
        last = F.lit(end).cast("date")
        cond = cond & (ts < F.date_add(last, 1).cast("timestamp_ntz"))
        if month is not None:
            cond = cond & (month <= F.trunc(last, "month"))
    return facts.where(cond)


PURCHASE_MONTH = "purchase_month"


def with_purchase_month(facts: DataFrame) -> DataFrame:
    """The facts with ``purchase_month`` (first day of the purchase month), for partitioned writes."""
    return facts.withColumn(PURCHASE_MONTH, F.trunc(F.to_date(schemas.PURCHASE_TS), "month"))


def filter_orders(facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Fact rows passing the state and date filter, with their purchase date added."""
    kept = filter_dates(filter_states(facts, flt.states), flt.start, flt.end)
    return kept.withColumn("order_date", F.to_date(schemas.PURCHASE_TS))


def matching_persons(facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Distinct persons with at least one fact row passing state and date together.

    The distinct runs as a hash aggregate with map-side combine, so the hot guest person is
    one row per map task before the shuffle.
    """
    return filter_orders(facts, flt).where(F.col(_PERSON).isNotNull()).select(_PERSON).distinct()


def cohort(rfm: DataFrame, facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Persons of the chosen segments with a matching order, keeping lifetime metrics."""
    chosen = filter_segments(rfm, flt.segments)
    return chosen.join(matching_persons(facts, flt), _PERSON, "left_semi")


def purchase_date_bounds(facts: DataFrame) -> DataFrame:
    """First and last purchase dates over all fact rows; both null when there are none."""
    ts = F.col(schemas.PURCHASE_TS)
    return facts.agg(F.to_date(F.min(ts)).alias("first_date"), F.to_date(F.max(ts)).alias("last_date"))


def filter_options(rfm: DataFrame, facts: DataFrame) -> DataFrame:
    """Distinct segments and states, numbered from 1 in ascending byte order, null first.

    Both lists are distinct aggregates whose size is bounded by the label and state
    vocabularies, so the numbering window runs over a handful of rows.
    """
    segs = rfm.select(F.lit("segment").alias("kind"), F.col("Segment").alias("value")).distinct()
    states = facts.select(F.lit("state").alias("kind"), F.col("customer_state").alias("value")).distinct()
    w = Window.partitionBy("kind").orderBy(F.col("value").asc_nulls_first())
    return segs.unionByName(states).select(
        "kind", F.row_number().over(w).cast("int").alias("position"), "value"
    )
