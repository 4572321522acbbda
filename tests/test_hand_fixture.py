"""Hand-worked expectations on the small fixture of made-up raw rows."""

import datetime as dt
from decimal import Decimal

import pytest

from rfmlens.filters import ReportFilter
from rfmlens.operators import cleaning, cohorts, reports, scoring, totals
from rfmlens.operators.facts import order_facts
from tests.fixture import raw_tables

D = Decimal


@pytest.fixture(scope="module")
def raw(spark):
    return raw_tables(spark)


@pytest.fixture(scope="module")
def facts(raw):
    return order_facts(raw).cache()


@pytest.fixture(scope="module")
def rfm(facts):
    return scoring.rfm_segments(facts).cache()


def test_stage_row_counts(raw, facts):
    assert cleaning.clean_customers(raw.customers).count() == 6
    assert cleaning.clean_orders(raw.orders).count() == 10
    assert cleaning.delivered_orders(raw.orders).count() == 8
    assert cleaning.fulfilment_orders(raw.orders).count() == 9
    assert totals.payment_totals(raw.payments).count() == 8
    assert totals.item_totals(raw.lines).count() == 4
    assert facts.count() == 7


def test_clean_customers_keeps_earliest_and_trims(raw):
    rows = {r["customer_id"]: r for r in cleaning.clean_customers(raw.customers).collect()}
    assert rows["c1"]["customer_unique_id"] == "u1"
    assert rows["c1"]["customer_state"] == "SP"
    assert rows["c5"]["customer_state"] is None


def test_fact_rows(facts):
    got = {
        r["order_id"]: (r["customer_unique_id"], r["customer_state"], r["payment_value"], r["total_price"], r["total_freight"])
        for r in facts.collect()
    }
    assert got == {
        "o1": ("u1", "SP", D("100.00"), D("90.00"), D("10.00")),
        "o2": ("u1", "RJ", D("50.50"), D("45.00"), D("5.50")),
        "o3": ("u2", "MG", D("30.00"), D("0.00"), D("0.00")),
        "o4": ("u3", "SP", D("200.00"), D("190.00"), D("10.00")),
        "o5": ("u4", None, D("0.00"), D("0.00"), D("0.00")),
        "o11": (None, None, D("10.00"), D("0.00"), D("0.00")),
        "o12": ("u3", "SP", D("5.25"), D("0.00"), D("0.00")),
    }


def test_snapshot_and_quartiles(facts):
    assert scoring.snapshot(facts).first()["snapshot"] == dt.datetime(2018, 3, 3, 12, 0)
    q = {r["metric"]: (r["q25"], r["q50"], r["q75"]) for r in scoring.quartile_table(scoring.rfm_metrics(facts)).collect()}
    assert q == {"Recency": (2.75, 25.0, 58.25), "Frequency": (1.0, 1.5, 2.0), "Monetary": (22.5, 90.25, 164.1875)}


def test_scores_and_segments(rfm):
    got = {r["customer_unique_id"]: (r["Recency"], r["Frequency"], r["Monetary"], r["RFM_Score"], r["Segment"]) for r in rfm.collect()}
    assert got == {
        "u1": (2, 2, D("150.50"), "433", "VIP High-Spender"),
        "u2": (3, 1, D("30.00"), "312", "Opportunity Segment"),
        "u3": (47, 2, D("205.25"), "234", "Opportunity Segment"),
        "u4": (92, 1, D("0.00"), "111", "At Risk"),
    }


@pytest.mark.parametrize(
    "flt, kpi, trend_days, trend_revenue",
    [
        (ReportFilter(), (4, D("385.75"), 1.5, 36.0), 6, D("390.50")),
        (ReportFilter(states=["RJ"]), (1, D("150.50"), 2.0, 2.0), 1, D("50.50")),
        (ReportFilter(states=["SP"], start="2018-03-01", end="2018-03-01"), (0, D("0.00"), 0.0, 0.0), 0, None),
        (ReportFilter(segments=[]), (0, D("0.00"), 0.0, 0.0), 6, D("390.50")),
    ],
)
def test_filters(rfm, facts, flt, kpi, trend_days, trend_revenue):
    k = reports.kpis(cohorts.cohort(rfm, facts, flt)).first()
    assert (k["customers"], k["total_monetary"], k["mean_frequency"], k["mean_recency"]) == kpi
    trend = reports.daily_trend(facts, flt).collect()
    assert len(trend) == trend_days
    if trend_revenue is not None:
        assert sum(r["Revenue"] for r in trend) == trend_revenue


def test_payment_mix(raw):
    got = {r["payment_type"]: (r["position"], r["percent"]) for r in reports.payment_mix(raw.payments).collect()}
    assert got == {"credit_card": (1, 50.0), "voucher": (2, 30.0), "boleto": (3, 20.0)}


def test_top_customers(rfm, facts):
    rows = reports.top_customers(cohorts.cohort(rfm, facts), 5).collect()
    assert [r["customer_unique_id"] for r in rows][:2] == ["u3", "u1"]
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))


def test_null_state_is_selectable(facts):
    rows = cohorts.filter_states(facts, [None]).collect()
    assert sorted(r["order_id"] for r in rows) == ["o11", "o5"]
