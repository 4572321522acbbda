"""Report panels over a cohort of scored persons or over filtered fact rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.filters import ReportFilter
from rfmlens.functions import to_cents
from rfmlens.operators.cohorts import filter_dates, filter_orders, filter_segments

_PERSON = "customer_unique_id"
BINS = 30


def _mean(total, count):
    """Mean as one double division of exact totals, 0 when there is nothing to average."""
    return F.coalesce(F.try_divide(total.cast("double"), count.cast("double")), F.lit(0.0))


def share_of_total(column: str, *keys: str) -> Column:
    """A number's fraction of its sum over the rows with the same keys, null where that is 0.

    For grouped rows only: all rows with the same keys come into one task.
    """
    total = F.sum(column).over(Window.partitionBy(*keys))
    return F.when(total != 0, F.col(column).cast("double") / total.cast("double"))


def _kpi_columns():
    return [
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("Monetary"), F.lit(0)).cast(schemas.TOTAL_MONEY).alias("total_monetary"),
        _mean(F.sum("Frequency"), F.count("Frequency")).alias("mean_frequency"),
        _mean(F.sum("Recency"), F.count("Recency")).alias("mean_recency"),
    ]


def kpis(cohort: DataFrame) -> DataFrame:
    """One row: persons, total Monetary, mean Frequency and mean Recency; zeros when empty."""
    return cohort.agg(*_kpi_columns())


def kpis_by_state(rfm: DataFrame, facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """KPIs per non-null state, each as if that one state were selected.

    A person counts in every state where one of its in-range fact rows sits. The distinct
    (state, person) pairs are reduced map-side before they meet the scored persons.
    """
    chosen = filter_segments(rfm, flt.segments)
    pairs = (
        filter_dates(facts, flt.start, flt.end)
        .where(F.col("customer_state").isNotNull() & F.col(_PERSON).isNotNull())
        .select("customer_state", _PERSON)
        .distinct()
    )
    per_state = pairs.join(chosen, _PERSON).groupBy("customer_state").agg(*_kpi_columns())
    states = facts.where(F.col("customer_state").isNotNull()).select("customer_state").distinct()
    return states.join(per_state, "customer_state", "left").select(
        "customer_state",
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        F.coalesce("total_monetary", F.lit(0).cast(schemas.TOTAL_MONEY)).alias("total_monetary"),
        F.coalesce("mean_frequency", F.lit(0.0)).alias("mean_frequency"),
        F.coalesce("mean_recency", F.lit(0.0)).alias("mean_recency"),
    )


def segment_summary(cohort: DataFrame) -> DataFrame:
    """Persons and Monetary per segment with a person, ranked by revenue then label."""
    per_segment = cohort.groupBy("Segment").agg(
        F.count(F.lit(1)).alias("CustomerCount"),
        F.sum("Monetary").cast(schemas.TOTAL_MONEY).alias("Revenue"),
    )
    w = Window.orderBy(F.col("Revenue").desc(), F.col("Segment").asc())
    return per_segment.select(
        F.row_number().over(w).cast("int").alias("position"), "Segment", "CustomerCount", "Revenue"
    )


def segment_revenue_share(cohort: DataFrame) -> DataFrame:
    """Each segment's fraction of the cohort's Monetary; null everywhere when the total is 0."""
    per_segment = cohort.groupBy("Segment").agg(F.sum("Monetary").cast(schemas.TOTAL_MONEY).alias("Revenue"))
    return per_segment.select("Segment", "Revenue", share_of_total("Revenue").alias("share"))


def rfm_scatter(cohort: DataFrame) -> DataFrame:
    """One point per cohort person, no sampling."""
    return cohort.select(_PERSON, "Recency", "Frequency", "Monetary", "Segment")


def histogram(values: DataFrame, column: str, bins: int = BINS, scale: float = 1.0) -> DataFrame:
    """Equal-width bins over the non-null integer ``column`` between its min and max.

    ``bin = min(floor((x - lo) * bins / (hi - lo)), bins - 1)`` in integer arithmetic, bin 0
    when ``hi = lo``. The range is one broadcast row; counting is a hash aggregate on the bin.
    ``lower``/``upper`` are divided by ``scale`` (100 turns cents into currency units).
    """
    x = values.select(F.col(column).cast("decimal(28,0)").alias("x")).where(F.col("x").isNotNull())
    rng = x.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    span = F.col("hi") - F.col("lo")
    binned = x.crossJoin(F.broadcast(rng)).select(
        F.when(span == 0, F.lit(0))
        .otherwise(F.least(F.call_function("div", (F.col("x") - F.col("lo")) * bins, span), F.lit(bins - 1)))
        .cast("int")
        .alias("bin"),
        "lo",
        "hi",
    )
    counted = binned.groupBy("bin", "lo", "hi").agg(F.count(F.lit(1)).alias("count"))
    lo = F.col("lo").cast("double")
    width = (F.col("hi") - F.col("lo")).cast("double")
    return counted.select(
        "bin",
        ((lo + F.col("bin") * width / bins) / scale).alias("lower"),
        ((lo + (F.col("bin") + 1) * width / bins) / scale).alias("upper"),
        "count",
    )


def histogram_recency(cohort: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(cohort, "Recency", bins)


def histogram_frequency(cohort: DataFrame, bins: int = BINS) -> DataFrame:
    return histogram(cohort, "Frequency", bins)


def histogram_monetary(cohort: DataFrame, bins: int = BINS) -> DataFrame:
    cents = cohort.select(to_cents("Monetary").alias("Monetary_cents"))
    return histogram(cents, "Monetary_cents", bins, scale=100.0)


def _check_n(n: int) -> int:
    if not 5 <= int(n) <= 100:
        raise ValueError("n must lie between 5 and 100")
    return int(n)


def top_customers(cohort: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` persons with the greatest Monetary, ties by ascending person id.

    The sort and limit plan as a distributed top-k (each task keeps its best ``n``); the
    ranking window then runs over at most ``n`` rows.
    """
    n = _check_n(n)
    order = [F.col("Monetary").desc(), F.col(_PERSON).asc()]
    best = cohort.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        _PERSON,
        "Segment",
        "Recency",
        "Frequency",
        "Monetary",
    )


def top_customers_per_segment(cohort: DataFrame, n: int = 25) -> DataFrame:
    """Per segment, the ``n`` persons with the greatest Monetary, ties by person id.

    A ``row_number() <= n`` filter over a per-segment window plans with a partial group limit
    before the shuffle, so each map task sends at most ``n`` rows per segment.
    """
    n = _check_n(n)
    w = Window.partitionBy("Segment").orderBy(F.col("Monetary").desc(), F.col(_PERSON).asc())
    ranked = cohort.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        "Segment", F.col("rank").cast("int").alias("rank"), _PERSON, "Recency", "Frequency", "Monetary"
    )


def daily_trend(facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Revenue and fact rows per purchase day over the state and date filter."""
    return (
        filter_orders(facts, flt)
        .groupBy("order_date")
        .agg(
            F.sum("payment_value").cast(schemas.TOTAL_MONEY).alias("Revenue"),
            F.count(F.lit(1)).alias("Orders"),
        )
    )


def daily_trend_by_state(facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Revenue and fact rows per purchase day and state; a null state is its own group."""
    return (
        filter_orders(facts, flt)
        .groupBy("order_date", "customer_state")
        .agg(
            F.sum("payment_value").cast(schemas.TOTAL_MONEY).alias("Revenue"),
            F.count(F.lit(1)).alias("Orders"),
        )
    )


def state_trend_share(facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Revenue per purchase month and state, and its share of the month's; a null state is its own group."""
    months = filter_orders(facts, flt).groupBy(F.trunc("order_date", "month").alias("month"), "customer_state").agg(
        F.sum("payment_value").cast(schemas.TOTAL_MONEY).alias("Revenue")
    )
    return months.select("month", "customer_state", "Revenue", share_of_total("Revenue", "month").alias("share"))


def report_cube(facts: DataFrame, rfm: DataFrame) -> DataFrame:
    """Revenue, orders and persons for every mix of month, state and segment, and for all their totals.

    ``by_month``, ``by_state`` and ``by_segment`` tell which of the three a row is split by; a null in
    another column stands for all values. Fact rows are summed per month, state and person before they
    are multiplied for the totals.
    """
    keys = ("month", "customer_state", "Segment")
    month = F.trunc(F.to_date(schemas.PURCHASE_TS), "month").alias("month")
    per_person = facts.where(F.col(schemas.PURCHASE_TS).isNotNull()).groupBy(month, "customer_state", _PERSON).agg(
        F.sum("payment_value").alias("Revenue"), F.count(F.lit(1)).alias("Orders")
    )
    return per_person.join(rfm.select(_PERSON, "Segment"), _PERSON, "left").cube(*keys).agg(
        *[(F.grouping(key) == 0).alias(name) for key, name in zip(keys, ("by_month", "by_state", "by_segment"), strict=True)],
        F.sum("Revenue").cast(schemas.TOTAL_MONEY).alias("Revenue"),
        F.sum("Orders").alias("Orders"),
        F.count_distinct(_PERSON).alias("persons"),
    )


def cube_report(cube: DataFrame, *, by_month: bool = False, by_state: bool = False, by_segment: bool = False) -> DataFrame:
    """The figures of a stored :func:`report_cube` split by the chosen columns."""
    split = {"month": by_month, "customer_state": by_state, "Segment": by_segment}
    rows = cube.where((F.col("by_month") == by_month) & (F.col("by_state") == by_state) & (F.col("by_segment") == by_segment))
    return rows.select(*[column for column, chosen in split.items() if chosen], "Revenue", "Orders", "persons")


def monthly_trend(facts: DataFrame, flt: ReportFilter = ReportFilter()) -> DataFrame:
    """Revenue, fact rows and distinct persons per purchase month.

    Rows are summed per month and person first, which collapses the hot guest person map-side,
    then per month, so one pass over the facts gives all three figures.
    """
    rows = filter_orders(facts, flt).withColumn("month", F.trunc("order_date", "month"))
    per_person = rows.groupBy("month", _PERSON).agg(F.sum("payment_value").alias("Revenue"), F.count(F.lit(1)).alias("Orders"))
    return per_person.groupBy("month").agg(
        F.sum("Revenue").cast(schemas.TOTAL_MONEY).alias("Revenue"),
        F.sum("Orders").alias("Orders"),
        F.count(_PERSON).alias("persons"),
    )


def payment_mix(payments: DataFrame) -> DataFrame:
    """Percentage of payment rows per non-null type, ranked by share then type."""
    counts = payments.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(F.count(F.lit(1)).alias("_rows"))
    total = F.sum("_rows").over(Window.partitionBy())
    shares = counts.select("payment_type", (F.col("_rows") * 100 / total).alias("percent"))
    w = Window.orderBy(F.col("percent").desc(), F.col("payment_type").asc())
    return shares.select(F.row_number().over(w).cast("int").alias("position"), "payment_type", "percent")


def payment_mix_by_segment(payments: DataFrame, facts: DataFrame, rfm: DataFrame) -> DataFrame:
    """Share of payment rows per type within each segment.

    A payment row counts once per fact row of its order with a person. Payment rows are
    counted per (order, type) and fact rows per (order, person) before the order join, then
    combined per (person, type) before the person join, so no hot order or person is shuffled
    row by row.
    """
    pay = (
        payments.where(F.col("payment_type").isNotNull())
        .groupBy("order_id", "payment_type")
        .agg(F.count(F.lit(1)).alias("_pay_rows"))
    )
    fact_rows = (
        facts.where(F.col(_PERSON).isNotNull())
        .groupBy("order_id", _PERSON)
        .agg(F.count(F.lit(1)).alias("_fact_rows"))
    )
    per_person = (
        pay.join(fact_rows, "order_id")
        .groupBy(_PERSON, "payment_type")
        .agg(F.sum(F.col("_pay_rows") * F.col("_fact_rows")).alias("_rows"))
    )
    per_segment = (
        per_person.join(rfm.select(_PERSON, "Segment"), _PERSON)
        .groupBy("Segment", "payment_type")
        .agg(F.sum("_rows").alias("_rows"))
    )
    w = Window.partitionBy("Segment")
    return per_segment.select(
        "Segment",
        "payment_type",
        (F.col("_rows") * 100 / F.sum("_rows").over(w)).alias("percent"),
    )


def state_segment_matrix(rfm: DataFrame, facts: DataFrame, start=None, end=None) -> DataFrame:
    """Persons and their lifetime Monetary per (state, segment); a person may sit in several states."""
    pairs = (
        filter_dates(facts, start, end)
        .where(F.col(_PERSON).isNotNull())
        .select("customer_state", _PERSON)
        .distinct()
    )
    return (
        pairs.join(rfm.select(_PERSON, "Segment", "Monetary"), _PERSON)
        .groupBy("customer_state", "Segment")
        .agg(
            F.count(F.lit(1)).alias("persons"),
            F.sum("Monetary").cast(schemas.TOTAL_MONEY).alias("monetary"),
        )
    )
