"""Physical-plan properties the operators rely on at scale."""

import os
import re

import pytest

from rfmlens.operators import cohorts, history, reports, scoring
from rfmlens.operators.facts import order_facts
from rfmlens.plans.workbench import Workbench
from rfmlens.sources import read_raw_parquet
from tests.conftest import data_root

PATH = os.path.join(data_root(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wb(spark):
    w = Workbench.from_folder(spark, PATH)
    w.rfm
    return w


def test_fact_plan_stays_in_the_jvm_and_prunes(spark):
    plan = _plan(order_facts(read_raw_parquet(spark, PATH)))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(order_status,delivered\)", plan)
    orders_schema = re.search(r"ReadSchema: struct<order_id:string,customer_id:string,order_status:string,order_purchase_timestamp:string>", plan)
    assert orders_schema, "the order scan reads only the four columns it needs"


def test_scoring_reads_no_order_lines(spark):
    w = Workbench.from_folder(spark, PATH)
    plan = _plan(w.facts_plan.drop("total_price", "total_freight"))
    assert "order_payments" in plan and "order_lines" not in plan


def test_migration_reads_the_facts_twice_per_cutoff_at_most(wb):
    scans = []

    def score(facts):
        scans.append(_plan(scoring.rfm_metrics(facts)).count("FileScan parquet"))
        return wb.score(facts)

    moved = history.segment_migration(wb.purchases, score=score)
    assert len(scans) == 2 and max(scans) <= 2
    assert "purchases" not in _plan(moved), "scores come from the stored metrics"


def test_scoring_plan_has_no_python(wb):
    plan = _plan(scoring.score_customers(wb.metrics))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_n_per_segment_limits_before_the_shuffle(wb, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.top_customers_per_segment(cohorts.cohort(wb.rfm, wb.facts), 25))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    partial = plan.find("WindowGroupLimit")
    assert "Partial" in plan and partial >= 0
    lines = plan.splitlines()
    partial_line = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    exchange_line = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(Segment" in line)
    assert exchange_line < partial_line, "the partial limit runs below (before) the exchange"


def test_global_top_n_is_a_distributed_top_k(wb, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.top_customers(cohorts.cohort(wb.rfm, wb.facts), 25))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_unpartitioned_windows_only_over_aggregates(wb, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        chosen = cohorts.cohort(wb.rfm, wb.facts)
        for df in (reports.segment_summary(chosen), reports.payment_mix(wb.raw.payments)):
            plan = _plan(df)
            window_at = plan.find("Window [")
            assert window_at >= 0
            below = plan[window_at:]
            assert "HashAggregate" in below, "the single-partition window reads aggregated rows"
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_semi_join_reduces_facts_to_distinct_persons(wb, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(cohorts.cohort(wb.rfm, wb.facts))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "LeftSemi" in plan
    assert re.search(r"HashAggregate\(keys=\[customer_unique_id#\d+\], functions=\[\]", plan)
