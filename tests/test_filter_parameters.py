"""Filters and cohorts with non-default selections, against SQL written for each selection."""

import datetime as dt
import os

import pytest

from rfmlens.filters import ReportFilter
from rfmlens.operators import cohorts, history, reports
from rfmlens.operators import expected_sql as sql
from rfmlens.plans.workbench import Workbench
from tests.compare import assert_same_rows, duckdb_over
from tests.conftest import data_root

PATH = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def wb(spark):
    w = Workbench.from_folder(spark, PATH)
    w.rfm
    return w


@pytest.fixture(scope="module")
def con():
    return duckdb_over(PATH)


def _orders_where(states, start, end):
    cond = ["order_purchase_timestamp IS NOT NULL"]
    if states:
        named = [s for s in states if s is not None]
        parts = [f"customer_state IN ({', '.join(repr(s) for s in named)})"] if named else []
        if None in states:
            parts.append("customer_state IS NULL")
        cond.append("(" + " OR ".join(parts) + ")")
    if start:
        cond.append(f"CAST(order_purchase_timestamp AS DATE) >= DATE '{start}'")
    if end:
        cond.append(f"CAST(order_purchase_timestamp AS DATE) <= DATE '{end}'")
    return " AND ".join(cond)


SELECTIONS = [
    ReportFilter(states=["QA", None]),
    ReportFilter(states=["qa", "QA "], start="2017-06-01", end="2017-12-31"),
    ReportFilter(segments=["At Risk", "VIP High-Spender", "No Such Segment"], end="2018-03-01"),
    ReportFilter(segments=[], states=["QB"]),
    ReportFilter(start="2018-08-29", end="2018-08-29"),
]


@pytest.mark.parametrize("flt", SELECTIONS)
def test_filter_orders(wb, con, flt):
    where = _orders_where(flt.states, flt.start, flt.end)
    want = f"WITH {sql.FACTS_CTES} SELECT *, CAST(order_purchase_timestamp AS DATE) AS order_date FROM order_facts WHERE {where}"
    assert_same_rows(cohorts.filter_orders(wb.facts, flt), con, want)


@pytest.mark.parametrize("flt", SELECTIONS)
def test_cohort_and_kpis(wb, con, flt):
    where = _orders_where(flt.states, flt.start, flt.end)
    if flt.segments is None:
        seg = "TRUE"
    elif not flt.segments:
        seg = "FALSE"
    else:
        seg = "Segment IN (" + ", ".join(repr(s) for s in flt.segments) + ")"
    base = f"""WITH {sql.RFM_CTES},
        chosen AS (SELECT * FROM rfm WHERE {seg} AND customer_unique_id IN
                   (SELECT customer_unique_id FROM order_facts WHERE {where} AND customer_unique_id IS NOT NULL))"""
    chosen = cohorts.cohort(wb.rfm, wb.facts, flt)
    assert_same_rows(chosen, con, base + " SELECT * FROM chosen")
    assert_same_rows(
        reports.kpis(chosen),
        con,
        base + """ SELECT CAST(count(*) AS BIGINT), CAST(COALESCE(sum(Monetary), 0) AS DECIMAL(38,2)),
                  COALESCE(CAST(sum(Frequency) AS DOUBLE) / NULLIF(count(Frequency), 0), 0.0),
                  COALESCE(CAST(sum(Recency) AS DOUBLE) / NULLIF(count(Recency), 0), 0.0) FROM chosen""".replace(
            "SELECT CAST(count(*) AS BIGINT),", "SELECT CAST(count(*) AS BIGINT) AS customers,"
        ).replace("AS DECIMAL(38,2)),", "AS DECIMAL(38,2)) AS total_monetary,").replace(
            "NULLIF(count(Frequency), 0), 0.0),", "NULLIF(count(Frequency), 0), 0.0) AS mean_frequency,"
        ).replace("NULLIF(count(Recency), 0), 0.0) FROM", "NULLIF(count(Recency), 0), 0.0) AS mean_recency FROM"),
    )


def test_kpis_by_state_equal_single_state_kpis(wb):
    flt = ReportFilter(segments=["At Risk", "Opportunity Segment"], start="2017-01-01")
    by_state = {r["customer_state"]: r for r in reports.kpis_by_state(wb.rfm, wb.facts, flt).collect()}
    for state in ("QA", "qa", "QB ", "XD"):
        if state not in by_state:
            continue
        single = reports.kpis(cohorts.cohort(wb.rfm, wb.facts, ReportFilter(flt.segments, [state], flt.start, flt.end))).first()
        assert tuple(by_state[state][c] for c in ("customers", "total_monetary", "mean_frequency", "mean_recency")) == tuple(single)


def test_trend_laws(wb):
    flt = ReportFilter(states=["QA", "QB", None], start="2017-03-01", end="2018-05-31")
    daily = reports.daily_trend(wb.facts, flt).collect()
    by_state = reports.daily_trend_by_state(wb.facts, flt).collect()
    monthly = reports.monthly_trend(wb.facts, flt).collect()
    assert sum(r["Revenue"] for r in daily) == sum(r["Revenue"] for r in by_state) == sum(r["Revenue"] for r in monthly)
    assert sum(r["Orders"] for r in daily) == sum(r["Orders"] for r in monthly)
    assert all(dt.date(2017, 3, 1) <= r["order_date"] <= dt.date(2018, 5, 31) for r in daily)


def test_as_of_after_everything_keeps_persons_with_timestamps(wb):
    # Same persons as the scored table minus those without any valid timestamp; their scores
    # may differ, since rows without a timestamp leave Frequency, Monetary and the quartiles.
    late = history.rfm_as_of(wb.facts, dt.datetime(2030, 1, 1)).select("customer_unique_id")
    dated = cohorts.cohort(wb.rfm, wb.facts).select("customer_unique_id")
    assert late.exceptAll(dated).count() == 0 and dated.exceptAll(late).count() == 0
    early = history.rfm_as_of(wb.facts, dt.datetime(2017, 6, 1)).select("customer_unique_id")
    mid = history.rfm_as_of(wb.facts, dt.datetime(2018, 1, 1)).select("customer_unique_id")
    assert early.exceptAll(mid).count() == 0
    matrix = history.segment_transition_matrix(wb.facts)
    assert sum(r["persons"] for r in matrix.collect()) == history.rfm_as_of(wb.facts, history.DEFAULT_AFTER).count()
