"""Refresh jobs: required columns, failure handling, determinism and CSV round trips."""

import os
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rfmlens.functions import amount_or_zero
from rfmlens.operators.cleaning import clean_customers
from rfmlens.operators.facts import order_facts
from rfmlens.operators.quality import quarantine_bad_rows
from rfmlens.plans import refresh
from rfmlens.plans.storage import path_exists
from rfmlens.sources import RawTables, read_raw_csv, read_raw_parquet
from rfmlens.sources.tables import MissingColumnError
from tests.conftest import data_root
from tests.fixture import raw_tables


def _fresh():
    return tempfile.mkdtemp(prefix="run-jobs-", dir="/tmp")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_required_column_fails_before_writing(spark):
    raw = raw_tables(spark)
    broken = RawTables(raw.customers, raw.orders.drop("order_purchase_timestamp"), raw.payments, raw.lines)
    out = os.path.join(_fresh(), "refresh")
    with pytest.raises(MissingColumnError):
        refresh.full_refresh(spark, broken, out)
    assert not path_exists(spark, out)
    assert not refresh.refresh_succeeded(spark, out)


def test_scoring_fails_without_fact_table(spark):
    with pytest.raises(refresh.MissingFactTableError):
        refresh.score_order_facts(spark, os.path.join(_fresh(), "nowhere"), _fresh())


def test_full_refresh_reports_counts_and_is_repeatable(spark):
    raw = raw_tables(spark)
    a = refresh.full_refresh(spark, raw, os.path.join(_fresh(), "a"))
    b = refresh.full_refresh(spark, raw, os.path.join(_fresh(), "b"))
    assert a.row_counts == {"customers_clean": 6, "payments_agg": 8, "items_agg": 4, "order_facts": 7, "rfm": 4}
    assert refresh.refresh_succeeded(spark, a.folder)
    for stage in refresh.STAGES:
        _same(spark.read.parquet(a.paths[stage]), spark.read.parquet(b.paths[stage]))


def test_failed_refresh_into_an_old_folder_is_no_success(spark):
    raw = raw_tables(spark)
    out = os.path.join(_fresh(), "again")
    refresh.full_refresh(spark, raw, out)
    assert refresh.refresh_succeeded(spark, out)
    broken = replace(raw, payments=raw.payments.withColumn("payment_value", F.raise_error(F.lit("made up for the test")).cast("string")))
    with pytest.raises(Exception, match="made up for the test"):
        refresh.full_refresh(spark, broken, out)
    assert not refresh.refresh_succeeded(spark, out)


def test_large_amounts_keep_their_value(spark):
    rows = spark.createDataFrame([("99999999999999999.00",), ("1.005",), ("junk",), (None,)], "v string")
    assert [str(r[0]) for r in rows.select(amount_or_zero("v")).collect()] == ["99999999999999999.00", "1.01", "0.00", "0.00"]


def test_trend_reads_no_customers(spark):
    plan = order_facts(read_raw_parquet(spark, f"{data_root()}/sf0.001")).groupBy("order_purchase_timestamp").agg(F.sum("payment_value"))
    assert "customer_records" not in plan._jdf.queryExecution().optimizedPlan().toString()
    assert "customer_unique_id" not in plan._jdf.queryExecution().optimizedPlan().toString()


def test_customers_without_sequence_keep_the_first_row_of_the_files(spark):
    folder = _fresh()
    # Made-up records: each account comes back later with another person.
    for part in range(3):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", encoding="utf-8") as fh:
            fh.write("customer_id,customer_unique_id,customer_state\n" + "".join(f"c{i % 50},p{part}-{i},SP\n" for i in range(200)))
    paths = {"customer_records": folder}
    for table, df in raw_tables(spark).as_dict().items():
        if table != "customer_records":
            paths[table] = os.path.join(_fresh(), table)
            df.write.option("header", True).csv(paths[table])
    kept = clean_customers(read_raw_csv(spark, paths).customers).collect()
    assert {r["customer_id"]: r["customer_unique_id"] for r in kept} == {f"c{i}": f"p0-{i}" for i in range(50)}


def test_quarantine_skips_absent_columns(spark):
    raw = raw_tables(spark)
    whole = quarantine_bad_rows(raw)
    narrow = quarantine_bad_rows(replace(raw, orders=raw.orders.drop("order_status"), lines=raw.lines.drop("freight_value", "price")))
    _same(narrow, whole.where("reason not in ('missing_status', 'bad_freight', 'bad_price')"))


def test_score_only_refresh_uses_fresh_facts(spark):
    raw = raw_tables(spark)
    out = os.path.join(_fresh(), "score-only")
    result = refresh.full_refresh(spark, raw, out, save=False, score=True)
    assert set(result.row_counts) == {"rfm"} and result.row_counts["rfm"] == 4


def test_facts_ignore_row_order_and_partitioning(spark):
    raw = read_raw_parquet(spark, os.path.join(data_root(), "odd"))
    shuffled = RawTables(
        *(df.repartition(13, F.rand(seed=7)).sortWithinPartitions(F.rand(seed=3)) for df in (raw.customers, raw.orders, raw.payments, raw.lines))
    )
    _same(order_facts(shuffled), order_facts(raw))


def test_csv_ingest_binds_by_name_and_nulls_tokens(spark):
    root = _fresh()
    # Made-up export rows: reordered columns, a padded id, a quoted comma and missing-value tokens.
    rows = {
        "customer_records": ("ingest_seq,customer_state,customer_id,customer_unique_id,customer_city,customer_zip_code_prefix",
                             ['1,SP,c1,"\tu1 ","São, Paulo",01000', "2,NA,c2,u2,N/A,02000"]),
        "purchase_orders": ("order_status,order_id,customer_id,order_purchase_timestamp,ingested_at",
                            ["delivered,o1,c1,2018-01-01 10:00:00,2018-01-01 10:05:00.123456", "null,o2,c2,,2018-01-02 00:00:00"]),
        "order_payments": ("payment_value,order_id,payment_type", ["10.00,o1,credit_card", "None,o2,boleto"]),
        "order_lines": ("price,order_id,freight_value", ["5.00,o1,1.00"]),
    }
    paths = {}
    for table, (header, lines) in rows.items():
        paths[table] = os.path.join(root, f"{table}.csv")
        with open(paths[table], "w", encoding="utf-8") as fh:
            fh.write("\n".join([header, *lines]) + "\n")
    raw = read_raw_csv(spark, paths)
    c = {r["customer_id"]: r for r in raw.customers.collect()}
    assert c["c1"]["customer_unique_id"] == "\tu1 " and c["c1"]["customer_city"] == "São, Paulo"
    assert c["c2"]["customer_state"] is None and c["c2"]["customer_city"] is None
    assert c["c1"]["customer_zip_code_prefix"] == "01000" and c["c1"]["ingest_seq"] == 1
    o = {r["order_id"]: r for r in raw.orders.collect()}
    assert o["o2"]["order_status"] is None and o["o2"]["order_purchase_timestamp"] is None
    assert o["o1"]["ingested_at"].microsecond == 123456
    with open(paths["order_lines"], "w", encoding="utf-8") as fh:
        fh.write("price,freight_value\n5.00,1.00\n")
    with pytest.raises(MissingColumnError):
        read_raw_csv(spark, paths)


def test_month_partitioned_facts_prune_and_agree(spark):
    from rfmlens.filters import ReportFilter
    from rfmlens.operators import cohorts, reports

    raw = read_raw_parquet(spark, os.path.join(data_root(), "odd"))
    flat = refresh.build_order_facts(spark, raw, os.path.join(_fresh(), "flat"))
    parted = refresh.build_order_facts(spark, raw, os.path.join(_fresh(), "parted"), partition_by_month=True)
    assert flat.row_counts == parted.row_counts
    a = spark.read.parquet(flat.paths["order_facts"])
    b = spark.read.parquet(parted.paths["order_facts"])
    flt = ReportFilter(start="2017-03-15", end="2017-05-02")
    got = cohorts.filter_orders(b, flt).drop("purchase_month")
    _same(got, cohorts.filter_orders(a, flt))
    _same(reports.daily_trend(b, flt), reports.daily_trend(a, flt))
    plan = cohorts.filter_dates(b, flt.start, flt.end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    scored = refresh.score_order_facts(spark, parted.paths["order_facts"], _fresh())
    assert scored.row_counts["rfm"] == spark.read.parquet(
        refresh.score_order_facts(spark, flat.paths["order_facts"], _fresh()).paths["rfm"]
    ).count()
