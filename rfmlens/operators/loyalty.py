"""Repeat purchases: gaps between them, persons who come back, and who is likely to."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import whole_days_between
from rfmlens.operators.history import DEFAULT_CUTOFF
from rfmlens.operators.scoring import wallclock_literal

_PERSON = "customer_unique_id"


def _dated(facts: DataFrame) -> DataFrame:
    return facts.where(F.col(_PERSON).isNotNull() & F.col(schemas.PURCHASE_TS).isNotNull())


def purchase_gaps(facts: DataFrame) -> DataFrame:
    """Per person with two or more orders: median and longest whole days between neighbouring ones.

    Purchases on one calendar day lie less than 24 hours apart, so all gaps within a day are 0 and
    only its first and last purchase matter. Each person is thus reduced to one row per day before
    any two purchases are compared, which bounds the guest person too.
    """
    orders = _dated(facts).groupBy(_PERSON, "order_id").agg(F.min(schemas.PURCHASE_TS).alias("at"))
    days = orders.groupBy(_PERSON, F.to_date("at").alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("purchases")
    )
    before = F.lag("last").over(Window.partitionBy(_PERSON).orderBy("day"))
    persons = (
        days.select(_PERSON, "purchases", whole_days_between("first", before).alias("gap"))
        .groupBy(_PERSON)
        .agg(F.sum("purchases").alias("purchases"), F.sort_array(F.collect_list("gap")).alias("between_days"))
        .where("purchases >= 2")
    )
    gaps = F.col("purchases") - 1
    within_days = gaps - F.size("between_days")

    def gap_at(place: Column) -> Column:
        return F.when(place < within_days, 0).otherwise(F.get("between_days", (place - within_days).cast("int")))

    middle = gap_at(F.floor((gaps - 1) / 2)) + gap_at(F.floor(gaps / 2))
    return persons.select(
        _PERSON,
        "purchases",
        (middle / 2).alias("median_gap_days"),
        F.coalesce(F.array_max("between_days"), F.lit(0)).alias("max_gap_days"),
    )


def purchase_retention(facts: DataFrame) -> DataFrame:
    """Persons and revenue per month of first purchase and months since then.

    One pass over the facts leaves a row per person and active month. Everybody is active in their
    first month, whose count is therefore the size of the group.
    """
    months = _dated(facts).groupBy(_PERSON, F.trunc(F.to_date(schemas.PURCHASE_TS), "month").alias("month")).agg(
        F.sum("payment_value").alias("Revenue")
    )
    since = F.months_between("month", "first_month").cast("int")
    active = (
        months.withColumn("first_month", F.min("month").over(Window.partitionBy(_PERSON)))
        .groupBy("first_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_persons"), F.sum("Revenue").cast(schemas.TOTAL_MONEY).alias("Revenue"))
    )
    group = F.max("active_persons").over(Window.partitionBy("first_month"))
    return active.select(
        "first_month", "months_since", group.alias("group_persons"), "active_persons", (F.col("active_persons") / group).alias("retention"), "Revenue"
    )


def repurchase_forecast(
    facts: DataFrame, cutoff: _dt.datetime = DEFAULT_CUTOFF, horizon: int = 180, observed: int = 60, prior_persons: int = 20
) -> DataFrame:
    """Chance that each person known at ``cutoff`` buys again within ``horizon`` days, and whether they did.

    Persons are grouped by number of purchases (1 to 4 or more) and by time since the last one (up to
    1, 3, 7 months or more). The share of each group that bought in the last ``observed`` days before
    the cutoff, judged by what was known before these days, is carried over to the whole horizon. Small
    groups lean on the overall share with the weight of ``prior_persons``. Nothing purchased at or after
    the cutoff enters ``probability``. A single aggregate over the facts gives the state of each person
    at both times.
    """
    end = wallclock_literal(cutoff)
    start = wallclock_literal(cutoff - _dt.timedelta(days=observed))
    last = wallclock_literal(cutoff + _dt.timedelta(days=horizon))
    at = F.col(schemas.PURCHASE_TS)
    persons = _dated(facts).groupBy(_PERSON).agg(
        F.count_if(at < start).alias("n_before"),
        F.max(F.when(at < start, at)).alias("last_before"),
        F.count_if((at >= start) & (at < end)).alias("n_observed"),
        F.count_if(at < end).alias("n"),
        F.max(F.when(at < end, at)).alias("last"),
        F.coalesce(F.bool_or((at >= end) & (at < last)), F.lit(False)).alias("bought_again"),
    ).where("n > 0")

    def group(purchases: str, latest: str, now: Column) -> Column:
        months = F.floor(whole_days_between(now, latest) / 30)
        return F.struct(F.least(purchases, F.lit(4)).alias("purchases"), F.when(months < 1, 0).when(months < 3, 1).when(months < 7, 2).otherwise(3).alias("age"))

    bought = F.count_if(F.col("n_observed") > 0)
    known = persons.where("n_before > 0").groupBy(group("n_before", "last_before", start).alias("kind")).agg(
        bought.alias("bought"), F.count(F.lit(1)).alias("persons")
    )
    overall = known.agg(((F.coalesce(F.sum("bought"), F.lit(0)) + 1) / (F.coalesce(F.sum("persons"), F.lit(0)) + 2)).alias("overall"))
    grouped = persons.withColumn("kind", group("n", "last", end)).join(F.broadcast(known), "kind", "left").crossJoin(F.broadcast(overall))
    share = (F.coalesce("bought", F.lit(0)) + prior_persons * F.col("overall")) / (F.coalesce("persons", F.lit(0)) + prior_persons)
    return grouped.select(_PERSON, (1 - F.pow(1 - share, F.lit(horizon / observed))).alias("probability"), "bought_again")


def forecast_check(forecast: DataFrame) -> DataFrame:
    """One row that compares a forecast with what happened.

    ``expected`` and ``observed`` are the mean probability and the share who bought again. ``ranked``
    is the share of pairs, one person who bought again and one who did not, in which the first had the
    higher probability; ties count half. Equal probabilities are counted together first.
    """
    levels = forecast.groupBy("probability").agg(F.count_if(F.col("bought_again")).alias("yes"), F.count_if(~F.col("bought_again")).alias("no"))
    below = F.coalesce(F.sum("no").over(Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = levels.withColumn("won", F.col("yes") * (below + F.col("no") / 2)).agg(
        F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.sum("won").alias("won"), F.sum(F.col("probability") * (F.col("yes") + F.col("no"))).alias("expected")
    )
    persons = F.col("yes") + F.col("no")
    return sums.select(
        persons.alias("persons"),
        F.try_divide("expected", persons).alias("expected"),
        F.try_divide("yes", persons).alias("observed"),
        F.try_divide("won", F.col("yes") * F.col("no")).alias("ranked"),
    )
