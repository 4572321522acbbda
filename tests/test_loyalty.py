"""Repeat purchases, forecasts and stored report figures, on made-up fact rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import statistics
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rfmlens.operators import loyalty, reports, scoring
from rfmlens.operators.facts import order_facts
from rfmlens.plans.workbench import Workbench
from rfmlens.sources import read_raw_csv, read_raw_parquet
from tests.conftest import data_root
from tests.fixture import raw_tables

FACTS = "customer_unique_id string, order_id string, order_purchase_timestamp timestamp_ntz, payment_value decimal(28,2), customer_state string"


def made_up_facts(spark, rows):
    return spark.createDataFrame([(p, o, t, 1, "SP") for p, o, t in rows], FACTS.replace("decimal(28,2)", "int")).withColumn(
        "payment_value", F.col("payment_value").cast("decimal(28,2)")
    )


def test_gaps_equal_brute_force_with_one_huge_person(spark):
    rng = random.Random(4)
    start = dt.datetime(2017, 1, 1)
    rows = [(f"p{rng.randint(0, 60)}" if rng.random() < 0.5 else "guest", f"o{i // 2}", start + dt.timedelta(seconds=rng.randint(0, 300 * 86400)))
            for i in range(3000)]
    rows += [("same second", "a", start), ("same second", "b", start), ("one", "c", start), (None, "d", start), ("no time", "e", None)]
    first: dict[tuple, dt.datetime] = {}
    for person, order, at in rows:
        if person and at:
            first[person, order] = min(at, first.get((person, order), at))
    times = defaultdict(list)
    for (person, _), at in first.items():
        times[person].append(at)
    expected = {}
    for person, ats in times.items():
        gaps = [(b - a).days for a, b in zip(sorted(ats), sorted(ats)[1:])]
        if gaps:
            expected[person] = (len(ats), statistics.median(gaps), max(gaps))
    found = loyalty.purchase_gaps(made_up_facts(spark, rows).repartition(7)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


def test_forecast_ranks_persons_and_ignores_what_comes_later(spark):
    facts = Workbench(spark, read_raw_parquet(spark, os.path.join(data_root(), "sf0.1"))).purchases
    forecast = loyalty.repurchase_forecast(facts)
    check = loyalty.forecast_check(forecast).first()
    assert check["persons"] == scoring.rfm_as_of(facts, loyalty.DEFAULT_CUTOFF).count()
    assert check["ranked"] > 0.53 and abs(check["expected"] - check["observed"]) < 0.05
    rows = forecast.toPandas()
    again, not_again = rows[rows["bought_again"]]["probability"], rows[~rows["bought_again"]]["probability"]
    ranks = rows["probability"].rank()[rows["bought_again"]].sum()
    assert check["ranked"] == pytest.approx((ranks - len(again) * (len(again) + 1) / 2) / (len(again) * len(not_again)))
    only_before = loyalty.repurchase_forecast(facts.where("order_purchase_timestamp < timestamp_ntz '2018-01-01'"))
    assert not only_before.where("bought_again").count()
    before = only_before.toPandas().set_index("customer_unique_id")["probability"]
    assert (before.sort_index() == rows.set_index("customer_unique_id")["probability"].sort_index()).all()


def test_forecast_without_history_gives_everybody_a_chance(spark):
    facts = made_up_facts(spark, [("a", "1", dt.datetime(2017, 12, 31)), ("b", "2", dt.datetime(2018, 1, 1))])
    (row,) = loyalty.repurchase_forecast(facts).collect()
    assert row["customer_unique_id"] == "a" and 0 < row["probability"] < 1
    assert loyalty.repurchase_forecast(facts.limit(0)).isEmpty()


def test_stored_cube_answers_the_monthly_report(spark):
    wb = Workbench(spark, read_raw_parquet(spark, os.path.join(data_root(), "odd")))
    cube = reports.report_cube(wb.purchases, wb.rfm)
    assert sorted(reports.cube_report(cube, by_month=True).collect()) == sorted(reports.monthly_trend(wb.purchases).collect())
    (total,) = reports.cube_report(cube).collect()
    assert total["Orders"] == wb.purchases.where("order_purchase_timestamp is not null").count()
    assert reports.report_cube(wb.purchases.limit(0), wb.rfm).isEmpty()


def test_each_raw_table_is_scanned_once(spark):
    from rfmlens.plans import folder_queries as q

    folder = os.path.join(data_root(), "sf0.001")
    for query in (q.monthly_trend, q.payment_mix, q.payment_item_mismatch, q.revenue_reconciliation, q.customer_lifetime_gaps, q.purchase_retention):
        plan = query(spark, folder)._jdf.queryExecution().optimizedPlan()
        scans = re.findall(r"Relation \[.*", re.sub(r"#\d+L?", "", plan.toString()))
        assert scans and len(scans) == len(set(scans)), query.__name__


def test_the_largest_amounts_are_scored(spark):
    raw = raw_tables(spark)
    huge = raw.payments.withColumn("payment_value", F.when(F.col("order_id") == "o4", "99999999999999999999999.99").otherwise(F.col("payment_value")))
    metrics = scoring.rfm_metrics(order_facts(replace(raw, payments=huge)))
    scored = {r["customer_unique_id"]: r for r in scoring.score_customers(metrics).collect()}
    assert scored["u3"]["M_Score"] == 4 and str(scored["u3"]["Monetary"]).startswith("100000000000000000000005")
    bins = reports.histogram_monetary(scoring.score_customers(metrics)).collect()
    assert sum(r["count"] for r in bins) == len(scored) and {r["bin"] for r in bins} == {0, 29}


def test_exports_with_line_breaks_keep_their_text_and_order(spark, tmp_path):
    # Made-up exports: persons and states hold line breaks, quotes and commas.
    for part, rows in enumerate([['c1,"p\n1","S\r\nP"', 'c2,"say ""p2"", twice",RJ'], ['c1,"later",SP', 'c3,"\n p3",']]):
        (tmp_path / f"part-{part}.csv").write_bytes("\n".join(["customer_id,customer_unique_id,customer_state", *rows, ""]).encode())
    paths = {"customer_records": str(tmp_path / "part-*.csv")}
    for table, df in raw_tables(spark).as_dict().items():
        if table != "customer_records":
            paths[table] = str(tmp_path / table)
            df.write.option("header", True).csv(paths[table])
    from rfmlens.operators.cleaning import clean_customers

    raw = read_raw_csv(spark, paths)
    assert {tuple(r) for r in raw.customers.collect()} == {
        ("c1", "p\n1", "S\r\nP"), ("c2", 'say "p2", twice', "RJ"), ("c1", "later", "SP"), ("c3", "\n p3", None)
    }
    assert {tuple(r) for r in clean_customers(raw.customers).collect()} == {("c1", "p\n1", "S\r\nP"), ("c2", 'say "p2", twice', "RJ"), ("c3", "p3", None)}
