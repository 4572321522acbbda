"""Invariants linking report panels to the cohort they summarise."""

import os
from decimal import Decimal

import pytest

from rfmlens.filters import ReportFilter
from rfmlens.operators import cohorts, reports
from rfmlens.plans.workbench import Workbench
from tests.conftest import data_root


@pytest.fixture(scope="module")
def wb(spark):
    w = Workbench.from_folder(spark, os.path.join(data_root(), "odd"))
    w.rfm
    return w


FILTERS = [ReportFilter(), ReportFilter(states=["QA", "QB"], start="2017-05-01"), ReportFilter(segments=["At Risk"])]


@pytest.mark.parametrize("flt", FILTERS)
def test_panels_add_up_to_the_cohort(wb, flt):
    chosen = cohorts.cohort(wb.rfm, wb.facts, flt).cache()
    rows = chosen.collect()
    n = len(rows)
    summary = reports.segment_summary(chosen).collect()
    assert sum(r["CustomerCount"] for r in summary) == n
    assert [r["position"] for r in summary] == sorted(r["position"] for r in summary)
    revenue = sorted(((r["Revenue"], r["Segment"]) for r in summary), key=lambda t: (-t[0], t[1]))
    assert [s for _, s in revenue] == [r["Segment"] for r in sorted(summary, key=lambda r: r["position"])]
    shares = reports.segment_revenue_share(chosen).collect()
    total = sum((r["Monetary"] for r in rows), Decimal(0))
    if total > 0:
        assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    for hist, col in ((reports.histogram_recency, "Recency"), (reports.histogram_frequency, "Frequency"),
                      (reports.histogram_monetary, "Monetary")):
        bins = hist(chosen).collect()
        assert sum(b["count"] for b in bins) == sum(1 for r in rows if r[col] is not None)
        assert all(0 <= b["bin"] <= 29 and b["lower"] <= b["upper"] for b in bins)
    assert reports.rfm_scatter(chosen).count() == n
    chosen.unpersist()


def test_payment_mix_by_segment_sums_to_100(wb):
    rows = reports.payment_mix_by_segment(wb.raw.payments, wb.facts, wb.rfm).collect()
    per_segment = {}
    for r in rows:
        per_segment[r["Segment"]] = per_segment.get(r["Segment"], 0.0) + r["percent"]
    assert per_segment and all(v == pytest.approx(100.0) for v in per_segment.values())


def test_state_segment_matrix_counts_persons_per_state(wb):
    rows = reports.state_segment_matrix(wb.rfm, wb.facts).collect()
    assert sum(r["persons"] for r in rows) >= cohorts.cohort(wb.rfm, wb.facts).count()
    assert all(r["persons"] > 0 for r in rows)


def test_command_line_check(spark, capsys):
    from rfmlens.__main__ import main

    assert main(["check", "--raw", os.path.join(data_root(), "sf0.001")]) == 0
    assert "order_purchase_timestamp" in capsys.readouterr().out
