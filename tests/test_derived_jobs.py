"""Jobs over stored tables, and groups of persons: made-up rows and the laws that the results keep."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from rfmlens.operators.behaviour import behaviour_groups
from rfmlens.operators.facts import order_facts
from rfmlens.operators.operations import revenue_restatements
from rfmlens.operators.reports import daily_trend
from rfmlens.operators.scoring import rfm_segments
from rfmlens.plans.erasure import erase_persons, without_persons
from rfmlens.plans.linking import linked_persons
from rfmlens.plans.workbench import Workbench
from rfmlens.sources import read_raw_parquet
from tests.conftest import data_root
from tests.fixture import raw_tables


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_erased_persons_leave_no_trace_and_no_gap_in_revenue(spark, tmp_path):
    raw = raw_tables(spark)
    before = order_facts(raw)
    persons = spark.createDataFrame([("u1 ",), (None,), ("unknown",)], "customer_unique_id string")
    result = erase_persons(spark, raw, persons, str(tmp_path / "once"))
    facts = spark.read.parquet(result.paths["order_facts"])
    assert _rows(daily_trend(facts)) == _rows(daily_trend(before))
    erased = F.coalesce(F.col("customer_unique_id") == "u1", F.lit(False))
    expected = before.select(
        *[F.when(~erased, F.col(c)).alias(c) if c in ("customer_id", "customer_unique_id", "customer_state") else F.col(c) for c in before.columns]
    )
    assert _rows(facts) == _rows(expected)
    for folder, _, files in os.walk(tmp_path):
        if any(f.endswith(".parquet") for f in files):
            for row in spark.read.parquet(folder).collect():
                assert not {"u1", "  u1 ", "c1", "c2"} & set(row)
    stored = without_persons(raw, persons)
    again = without_persons(stored, persons)
    assert _rows(again.customers) == _rows(stored.customers) and _rows(again.orders) == _rows(stored.orders)
    nobody = without_persons(raw, persons.limit(0))
    assert _rows(nobody.customers) == _rows(raw.customers) and _rows(nobody.orders) == _rows(raw.orders)


def test_changes_up_to_any_day_add_up_to_the_trend_then_known(spark):
    raw = read_raw_parquet(spark, os.path.join(data_root(), "odd"))
    arrival = F.to_date("ingested_at").alias("arrival_date")
    orders = raw.orders.where("order_status = 'delivered'").select(
        "order_id", F.expr("try_cast(order_purchase_timestamp as timestamp_ntz)").alias("order_purchase_timestamp"), arrival
    )
    payments = raw.payments.select("order_id", F.coalesce(F.expr("try_cast(payment_value as decimal(28,2))"), F.lit(0)).alias("payment_value"), arrival)
    changes = revenue_restatements(orders, payments).cache()
    for day in (dt.date(2017, 3, 1), dt.date(2018, 2, 10), dt.date(2030, 1, 1)):
        so_far = changes.where(F.col("arrival_date") <= day).groupBy("order_date").agg(F.sum("Revenue_change").alias("r"), F.sum("Orders_change").alias("n"))
        until = F.col("ingested_at") < F.date_add(F.lit(day), 1)
        known = daily_trend(order_facts(type(raw)(raw.customers, raw.orders.where(until), raw.payments.where(until), raw.lines)))
        assert {tuple(r) for r in so_far.where("n != 0").collect()} == {tuple(r) for r in known.collect()}


def test_persons_linked_over_a_long_chain_are_one_group(spark):
    # Made-up accounts: each is recorded with two neighbours of a chain; one repeats, one has an empty person.
    chain = [f"p{i * 37 % 101:03}" for i in range(101)]
    rows = [(f"c{i}", person) for i in range(100) for person in chain[i : i + 2]]
    rows += [("c0", f" {chain[0]}\t"), ("alone", "q"), ("alone", ""), ("alone", None), (None, "x"), (None, "y")]
    customers = spark.createDataFrame(rows, "customer_id string, customer_unique_id string").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in linked_persons(customers, lambda df: df.checkpoint()).collect()}
    assert found == {p: ("p000", 101, 1 if p in (chain[0], chain[-1]) else 2) for p in chain}


def test_behaviour_groups_are_tight_and_numbered_by_money(spark):
    rfm = Workbench(spark, read_raw_parquet(spark, os.path.join(data_root(), "sf0.01"))).rfm
    grouped = behaviour_groups(rfm).join(rfm.drop("Segment"), "customer_unique_id").toPandas()
    assert len(grouped) == rfm.count() and grouped["behaviour_group"].isna().equals(grouped["Recency"].isna())
    grouped = grouped.dropna(subset=["Recency"])
    money = grouped["Monetary"].astype(float)
    points = np.column_stack([grouped["Recency"].astype(float), np.log(grouped["Frequency"]), np.log1p(money.clip(lower=0))])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    group = grouped["behaviour_group"].astype(int).to_numpy()
    means = money.groupby(group).mean()
    assert list(means.index) == [1, 2, 3, 4, 5, 6] and means.is_monotonic_decreasing

    def centres_of(labels):
        return np.array([points[labels == g].mean(axis=0) for g in np.unique(labels)])

    def distances(centres):
        return ((points[:, None] - centres[None]) ** 2).sum(axis=2)

    away = distances(centres_of(group))
    assert (away.argmin(axis=1) + 1 != group).mean() <= 0.01
    cost = away.min(axis=1).sum()
    rng = np.random.default_rng(1)
    for _ in range(10):
        centres = points[rng.choice(len(points), 6, replace=False)]
        for _ in range(40):
            centres = centres_of(distances(centres).argmin(axis=1))
        assert distances(centres).min(axis=1).sum() > 0.8 * cost
    few = rfm.where("Recency is not null").limit(1)
    same = few.unionByName(few).unionByName(rfm.where("Recency is null").limit(1))
    assert sorted(str(r["behaviour_group"]) for r in behaviour_groups(same).collect())[:2] == ["1", "1"]
    assert behaviour_groups(rfm.limit(0)).isEmpty()
