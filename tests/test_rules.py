"""Scoring rules, elapsed days, parsing and report edge cases on small made-up inputs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rfmlens.functions import amount_or_zero, blank_to_null, parse_wallclock, whole_days_between
from rfmlens.operators import reports, scoring, totals
from rfmlens.operators.scoring import segment_label

SEGMENT_CELLS = {
    "VIP High-Spender": 8,
    "Frequent Bargain Buyer": 16,
    "New Potential": 8,
    "One-Time Big Purchase": 6,
    "At Risk": 12,
    "Opportunity Segment": 14,
}


def test_all_64_score_cells(spark):
    cells = spark.createDataFrame([(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)], "r int, f int, m int")
    labelled = cells.select(segment_label(F.col("r"), F.col("f"), F.col("m")).alias("s"), "r", "f", "m")
    counts = {r["s"]: r["count"] for r in labelled.groupBy("s").count().collect()}
    assert counts == SEGMENT_CELLS
    by_code = {(r["r"], r["f"], r["m"]): r["s"] for r in labelled.collect()}
    assert by_code[(4, 1, 4)] == "New Potential"
    assert by_code[(1, 1, 4)] == "One-Time Big Purchase"
    assert by_code[(1, 4, 4)] == "Opportunity Segment"


def test_one_customer_is_new_potential(spark):
    m = spark.createDataFrame([("p", 1, 1, Decimal("10.00"))], "customer_unique_id string, Recency int, Frequency bigint, Monetary decimal(28,2)")
    row = scoring.score_customers(m).first()
    assert (row["RFM_Score"], row["Segment"]) == ("411", "New Potential")


def test_null_recency_scores_one(spark):
    m = spark.createDataFrame(
        [("a", None, 1, Decimal("1.00")), ("b", 5, 2, Decimal("2.00")), ("c", 9, 3, Decimal("3.00"))],
        "customer_unique_id string, Recency int, Frequency bigint, Monetary decimal(28,2)",
    )
    got = {r["customer_unique_id"]: r["R_Score"] for r in scoring.score_customers(m).collect()}
    assert got["a"] == 1


def test_equal_values_share_scores(spark):
    m = spark.createDataFrame(
        [(f"p{i}", 10, 1 if i < 4 else 5, Decimal("7.00")) for i in range(5)],
        "customer_unique_id string, Recency int, Frequency bigint, Monetary decimal(28,2)",
    )
    rows = scoring.score_customers(m).collect()
    assert {r["F_Score"] for r in rows if r["Frequency"] == 1} == {1}
    assert {r["F_Score"] for r in rows if r["Frequency"] == 5} == {4}
    assert len({(r["R_Score"], r["M_Score"]) for r in rows}) == 1


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Kolkata"])
def test_elapsed_days_ignore_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame(
            [("2017-10-15 00:30:00", "2017-10-16 00:45:00", 1), ("2018-01-01 10:00:00", "2018-01-02 12:00:00", 1),
             ("2018-01-01 10:00:00", "2018-01-03 09:59:59", 1), ("2018-01-01 10:00:00", "2018-01-03 10:00:00", 2)],
            "a string, b string, want int",
        )
        got = df.select(whole_days_between(parse_wallclock("b"), parse_wallclock("a")).alias("d"), "want").collect()
        assert [r["d"] for r in got] == [r["want"] for r in got]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_wallclock_parsing(spark):
    # Made-up timestamp texts, valid and broken.
    texts = ["2018-01-02 03:04:05", "2018-01-02", "2017-02-29 10:00:00", "31/12/2017 10:00", "not-a-date", "NaT",
             None, " 2018-01-02", "2018-01-02 24:00:00", "2018", "2018-1-02 10:00:00", "2016-02-29 00:00:00"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_wallclock("t")).collect()]
    assert got == [dt.datetime(2018, 1, 2, 3, 4, 5), dt.datetime(2018, 1, 2), None, None, None, None,
                   None, None, None, None, None, dt.datetime(2016, 2, 29)]


def test_amount_parsing(spark):
    # Made-up amount texts, valid and junk.
    texts = ["12.50", " 7.1\t", "junk", "N/A", "", "12,50", "$19.90", "1.234.56", "-", "-3.00", "0.005", None, "5"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(amount_or_zero("t")).collect()]
    assert got == [Decimal(x) for x in ("12.50", "7.10", "0", "0", "0", "0", "0", "0", "0", "-3.00", "0.01", "0", "5.00")]


def test_unicode_trim(spark):
    # Made-up ids padded with space, tab, no-break space and em space.
    texts = ["  u1 ", "\tu2\u00a0", "\u2003u3\u3000", " \u00a0\u2003 ", "u\u00a04", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(blank_to_null("t")).collect()]
    assert got == ["u1", "u2", "u3", None, "u\u00a04", None]


def test_payments_with_junk_sum_valid_ones(spark):
    p = spark.createDataFrame([("o", "10"), ("o", "20"), ("o", "junk"), ("x", None)], "order_id string, payment_value string")
    got = {r["order_id"]: r["payment_value"] for r in totals.payment_totals(p).collect()}
    assert got == {"o": Decimal("30.00"), "x": Decimal("0.00")}


def test_items_without_freight_or_price(spark):
    lines = spark.createDataFrame([("o", "1.00"), ("o", "2.00")], "order_id string, price string")
    row = totals.item_totals(lines).first()
    assert (row["total_price"], row["total_freight"]) == (Decimal("3.00"), Decimal("0.00"))
    no_price = spark.createDataFrame([("o", "1.00")], "order_id string, freight_value string")
    empty = totals.item_totals(no_price)
    assert empty.count() == 0
    assert [f.name for f in empty.schema.fields] == ["order_id", "total_price", "total_freight"]


def test_constant_histogram_is_one_bin(spark):
    df = spark.createDataFrame([(5,), (5,), (5,)], "Recency int")
    rows = reports.histogram(df, "Recency").collect()
    assert [(r["bin"], r["count"], r["lower"], r["upper"]) for r in rows] == [(0, 3, 5.0, 5.0)]


def test_histogram_max_lands_in_last_bin(spark):
    df = spark.createDataFrame([(v,) for v in range(0, 61)], "Recency int")
    rows = {r["bin"]: r["count"] for r in reports.histogram(df, "Recency").collect()}
    assert len(rows) == 30 and rows[29] == 3 and sum(rows.values()) == 61


def test_top_customers_ties_break_by_id(spark):
    cohort = spark.createDataFrame(
        [(f"p{i:02d}", "At Risk", 1, 1, Decimal("9.00") if i < 8 else Decimal("1.00")) for i in range(12)],
        "customer_unique_id string, Segment string, Recency int, Frequency bigint, Monetary decimal(28,2)",
    )
    rows = reports.top_customers(cohort, 5).collect()
    assert [r["customer_unique_id"] for r in rows] == ["p00", "p01", "p02", "p03", "p04"]
    per_seg = reports.top_customers_per_segment(cohort, 5).collect()
    assert [r["customer_unique_id"] for r in sorted(per_seg, key=lambda r: r["rank"])] == ["p00", "p01", "p02", "p03", "p04"]


def test_empty_inputs_give_typed_empty_results(spark):
    metrics = spark.createDataFrame([], "customer_unique_id string, Recency int, Frequency bigint, Monetary decimal(28,2)")
    assert scoring.score_customers(metrics).count() == 0
    k = reports.kpis(scoring.score_customers(metrics)).first()
    assert (k["customers"], k["total_monetary"], k["mean_frequency"], k["mean_recency"]) == (0, Decimal("0.00"), 0.0, 0.0)
    q = {r["metric"]: r["q25"] for r in scoring.quartile_table(metrics).collect()}
    assert q == {"Recency": None, "Frequency": None, "Monetary": None}
