"""Queries without an exact expected statement, checked by brute force or by their error bound."""

import os

import pytest

from rfmlens.operators import expected_sql as sql
from rfmlens.plans import folder_queries as q
from rfmlens.schemas import SEGMENTS
from tests.compare import duckdb_over
from tests.conftest import data_root

FOLDERS = ("sf0.001", "odd")


def _folder(name):
    return os.path.join(data_root(), name)


def _metric_values(con):
    rows = con.sql(f"WITH {sql.RFM_CTES} SELECT Recency, Frequency, CAST(Monetary * 100 AS BIGINT) FROM rfm_metrics").fetchall()
    return {m: [r[i] for r in rows if r[i] is not None] for i, m in enumerate(("Recency", "Frequency", "Monetary"))}


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quartiles_meet_rank_bound(spark, folder):
    values = _metric_values(duckdb_over(_folder(folder)))
    for r in q.rfm_quartiles_approx(spark, _folder(folder)).collect():
        vals = values[r["metric"]]
        n = len(vals)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = r[name] * (100 if r["metric"] == "Monetary" else 1)
            v = round(v)
            assert v in set(vals)
            assert sum(x < v for x in vals) <= (p + 0.01) * n
            assert sum(x > v for x in vals) <= (1 - p + 0.01) * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_segments_differ_only_near_cuts(spark, folder):
    path = _folder(folder)
    exact = {r["customer_unique_id"]: r for r in q.rfm_segments(spark, path).collect()}
    approx = {r["customer_unique_id"]: r for r in q.rfm_segments_approx(spark, path).collect()}
    assert exact.keys() == approx.keys()
    values = _metric_values(duckdb_over(path))
    for metric, score in (("Recency", "R_Score"), ("Frequency", "F_Score"), ("Monetary", "M_Score")):
        ordered = sorted(values[metric])
        n = len(ordered)
        for pid, e in exact.items():
            a = approx[pid]
            assert a["RFM_Score"] == f"{a['R_Score']}{a['F_Score']}{a['M_Score']}"
            if e[score] == a[score]:
                continue
            x = e[metric] if metric != "Monetary" else round(e[metric] * 100)
            positions = [i for i, v in enumerate(ordered) if v == x]
            near = any(abs(i - (n - 1) * p) <= 0.01 * n + 1 for i in positions for p in (0.25, 0.5, 0.75))
            assert near, (pid, metric, e[score], a[score])
    assert {r["Segment"] for r in approx.values()} <= set(SEGMENTS)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates_within_bounds(spark, folder):
    path = _folder(folder)
    con = duckdb_over(path)
    ws = sql._WS
    exact = con.sql(f"SELECT count(DISTINCT NULLIF(trim(customer_unique_id, {ws}), '')) FROM customer_records").fetchall()[0][0]
    est = q.distinct_persons_approx(spark, path).first()["persons_estimate"]
    assert abs(est - exact) <= 0.02 * exact
    per_state = dict(
        con.sql(
            f"WITH {sql.CUSTOMERS_CLEAN_CTE} SELECT customer_state, count(DISTINCT customer_unique_id) "
            "FROM customers_clean WHERE customer_unique_id IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    got = {r["customer_state"]: r["persons_estimate"] for r in q.persons_per_state_approx(spark, path).collect()}
    assert got.keys() == per_state.keys()
    for state, n in per_state.items():
        assert abs(got[state] - n) <= (2 if n < 40 else 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_null_counts_brute_force(spark, folder):
    path = _folder(folder)
    con = duckdb_over(path)
    got = {(r["table_name"], r["column_name"]): r["null_count"] for r in q.null_counts(spark, path).collect()}
    for table, source in (("order_payments", "order_payments"), ("order_lines", "order_lines"),
                          ("order_facts", f"(WITH {sql.FACTS_CTES} SELECT * FROM order_facts)")):
        cols = [c[0] for c in con.sql(f"DESCRIBE SELECT * FROM {source}").fetchall()]
        for c in cols:
            want = con.sql(f"SELECT count(*) FROM {source} WHERE \"{c}\" IS NULL").fetchall()[0][0]
            assert got[(table, c)] == want, (table, c)
        assert {k for k in got if k[0] == table} == {(table, c) for c in cols}


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_profile_brute_force(spark, folder):
    path = _folder(folder)
    con = duckdb_over(path)
    rows = q.table_profile(spark, path).collect()
    for table in ("customer_records", "purchase_orders", "order_payments", "order_lines"):
        n = con.sql(f"SELECT count(*) FROM {table}").fetchall()[0][0]
        for r in (r for r in rows if r["table_name"] == table):
            assert r["row_count"] == n
            want = con.sql(f"SELECT count(\"{r['column_name']}\") FROM {table}").fetchall()[0][0]
            assert r["non_null"] == want
    facts = {r["column_name"]: r["data_type"] for r in rows if r["table_name"] == "order_facts"}
    assert facts["payment_value"] == "decimal(28,2)" and facts["order_purchase_timestamp"] == "timestamp_ntz"


def test_input_schema_validation(spark):
    rows = {(r["table_name"], r["column_name"]): (r["required"], r["present"]) for r in q.input_schema_validation(spark, _folder("sf0.001")).collect()}
    assert len(rows) == 17 and all(present for _, present in rows.values())
    assert rows[("order_lines", "price")] == (False, True)
    assert rows[("purchase_orders", "order_purchase_timestamp")] == (True, True)


def test_dashboard_panels_agree_with_their_queries(spark):
    path = _folder("sf0.001")
    measures = q.dashboard_report(spark, path).collect()
    kpi = {r["measure"]: r["value"] for r in measures if r["panel"] == "kpis"}
    k = q.kpis(spark, path).first()
    assert kpi["customers"] == k["customers"] and kpi["total_monetary"] == float(k["total_monetary"])
    top = {r["label"] for r in measures if r["panel"] == "top_customers"}
    assert top == {r["customer_unique_id"] for r in q.top_customers(spark, path).collect()}
