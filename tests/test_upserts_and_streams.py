"""Upsert laws (any batch order or split) and streaming jobs against their batch results."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from rfmlens.functions import blank_to_null
from rfmlens.operators.cleaning import clean_customers, delivered_orders
from rfmlens.operators.facts import order_facts
from rfmlens.operators.reports import daily_trend
from rfmlens.operators.scoring import quartile_table, rfm_metrics, rfm_segments
from rfmlens.operators.totals import payment_totals
from rfmlens.operators.upserts import merge_versions, pick_per_key
from rfmlens.plans.storage import ChangeTable, list_children
from rfmlens.sources import RawTables, read_raw_parquet
from rfmlens.streaming import incremental as inc
from tests.conftest import data_root
from tests.fixture import raw_tables


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _batches(df, n, seed):
    tagged = df.withColumn("_b", F.pmod(F.xxhash64(*df.columns, F.lit(seed)), F.lit(n)))
    parts = [tagged.where(F.col("_b") == i).drop("_b") for i in range(n)]
    random.Random(seed).shuffle(parts)
    return parts


def test_latest_order_version_law(spark):
    orders = read_raw_parquet(spark, f"{data_root()}/odd").orders
    want = pick_per_key(orders, "order_id", "ingested_at", "max")
    for seed in (1, 2):
        table = None
        for part in _batches(orders, 4, seed):
            table = merge_versions(table, part, "order_id", "ingested_at", "max")
        _same(table, want)


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


def _schema(df):
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def _arrive(folder, rows):
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_customer_dimension_stream_any_order(spark):
    raw = read_raw_parquet(spark, f"{data_root()}/odd")
    root = _fresh("dim")
    incoming = os.path.join(root, "incoming")
    parts = _batches(raw.customers, 4, 3)
    table = None
    for half in (parts[:2], parts[2:]):
        for p in half:
            _arrive(incoming, p)
        stream = inc.read_stream_folder(spark, incoming, _schema(raw.customers))
        table = inc.customer_dim_upsert(stream, os.path.join(root, "table"), os.path.join(root, "ckpt"))
    _same(table.read().drop("ingest_seq"), clean_customers(raw.customers))


def test_payment_totals_stream_restart(spark):
    raw = raw_tables(spark)
    root = _fresh("pay")
    incoming = os.path.join(root, "incoming")
    table = None
    for part in (raw.payments.where(F.col("order_id") < "o4"), raw.payments.where(F.col("order_id") >= "o4")):
        _arrive(incoming, part)
        stream = inc.read_stream_folder(spark, incoming, _schema(raw.payments))
        table = inc.payment_totals_stream(stream, os.path.join(root, "table"), os.path.join(root, "ckpt"))
    _same(table.read(), payment_totals(raw.payments))


def _live_run(spark, root, raw, arrived):
    """One run of the live refresh after more rows arrived; `arrived` picks them from each table."""
    streams = []
    for name, df in raw.as_dict().items():
        incoming = os.path.join(root, name)
        _arrive(incoming, arrived(name, df))
        streams.append(inc.read_stream_folder(spark, incoming, _schema(df)))
    customers, orders, payments, lines = streams
    return inc.live_refresh(RawTables(customers, orders, payments, lines), os.path.join(root, "tables"), os.path.join(root, "ckpt"))


@pytest.mark.parametrize("seed", [1, 2])
def test_live_facts_and_scores_do_not_depend_on_arrival(spark, seed):
    raw = raw_tables(spark)
    root = _fresh("live")
    for run in range(3):
        # Which run brings a row is drawn anew for each table, so accounts, payments and lines may follow their order.
        store = _live_run(spark, root, raw, lambda name, df: df.where(F.pmod(F.xxhash64(*df.columns, F.lit(name), F.lit(seed)), F.lit(3)) == run))
        if run == 1:
            store.merge()
    facts = order_facts(raw)
    _same(store.facts(), facts)
    _same(store.publish_scores(), rfm_segments(facts))
    _same(store.publish_daily_trend(), daily_trend(facts))
    store.merge()
    _same(store.facts(), facts)


def test_an_earlier_record_that_arrives_late_changes_the_person(spark):
    raw = raw_tables(spark)
    root = _fresh("account")
    is_first = F.col("ingest_seq") == 1
    store = _live_run(spark, root, raw, lambda name, df: df.where(~is_first) if name == "customer_records" else df)
    assert {r[0] for r in store.facts().where("customer_id = 'c1'").select("customer_unique_id").collect()} == {"u9"}
    store = _live_run(spark, root, raw, lambda name, df: df.where(is_first) if name == "customer_records" else df.limit(0))
    _same(store.facts(), order_facts(raw))


def _append(store, raw, batch, arrived):
    """Add rows to the live tables as one batch of each stream; `arrived` picks them from each table."""
    orders, payments, customers = (arrived(name, raw.as_dict()[name]) for name in ("purchase_orders", "order_payments", "customer_records"))
    store.orders.append(delivered_orders(orders), batch)
    store.payments.append(payment_totals(payments), batch)
    person = blank_to_null("customer_unique_id").alias("customer_unique_id")
    store.accounts.append(customers.select("customer_id", person, "customer_state", "ingest_seq"), batch)


def _drawn(batch, seed):
    """Rows of one of two batches; accounts and payments may follow their order."""
    return lambda name, df: df.where(F.pmod(F.xxhash64(*df.columns, F.lit(name), F.lit(seed)), F.lit(2)) == batch)


@pytest.mark.parametrize("tables", ["hand-made", "odd"])
def test_live_quartiles_equal_those_of_all_persons(spark, monkeypatch, tables):
    raw = raw_tables(spark) if tables == "hand-made" else read_raw_parquet(spark, f"{data_root()}/odd")
    store = inc.LiveTables(spark, _fresh("quartiles"))
    _append(store, raw, 0, _drawn(0, 5))
    store.quartiles.update()
    _append(store, raw, 1, _drawn(1, 5))

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:  # an update that breaks off runs again
        patch.setattr(store.quartiles.progress, "append", fail)
        with pytest.raises(OSError):
            store.quartiles.update()
    store.merge()
    assert store.quartiles.read().collect() == quartile_table(rfm_metrics(order_facts(raw))).collect()


def test_a_quartile_update_touches_only_changed_persons(spark):
    raw = read_raw_parquet(spark, f"{data_root()}/sf0.001")
    late = order_facts(raw).where("customer_unique_id is not null").agg(F.min("order_id")).first()[0]
    store = inc.LiveTables(spark, _fresh("touched"))
    _append(store, raw, 0, lambda name, df: df.where(F.col("order_id") != late) if name == "order_payments" else df)
    store.quartiles.update()
    _append(store, raw, 1, lambda name, df: df.where(F.col("order_id") == late) if name == "order_payments" else df.limit(0))
    store.quartiles.update()
    assert store.quartiles.sums.rows(0, 1).count() == 1
    assert 1 <= store.quartiles.values.rows(0, 1).count() <= 6
    assert store.quartiles.read().collect() == quartile_table(rfm_metrics(order_facts(raw))).collect()


def test_quartiles_of_no_orders_are_null(spark):
    quartiles = inc.LiveTables(spark, _fresh("none")).quartiles
    assert not quartiles.started()
    quartiles.update()
    assert [tuple(r) for r in quartiles.read().collect()] == [(m, None, None, None) for m in ("Recency", "Frequency", "Monetary")]


def test_merged_batches_cannot_be_read_apart(spark):
    table = _counts(spark, _fresh("apart"))
    for batch in range(3):
        table.append(spark.range(1).selectExpr("id k", f"{batch + 1}L n"), batch)
    assert [table.read(until).first()["n"] for until in (0, 1, 2)] == [1, 3, 6]
    table.merge()
    assert table.read(2).first()["n"] == 6
    assert table.rows(2).isEmpty() and table.rows(until=-1).isEmpty()
    with pytest.raises(ValueError, match="merged"):
        table.rows(1)


def _counts(spark, root):
    return ChangeTable(spark, root, "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))


def _bytes(root):
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_a_batch_writes_as_much_as_it_holds(spark):
    root = _fresh("bytes")
    table = _counts(spark, root)
    table.append(spark.range(1_000_000).selectExpr("id k", "id * 7919 n"), 0)
    before = _bytes(root)
    table.append(spark.range(1).selectExpr("id k", "5L n"), 1)
    after = _bytes(root)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) < 2000 < sum(before.values()) / 1000
    assert table.read().where("k = 0").first()["n"] == 5


def test_a_batch_that_runs_again_counts_once(spark):
    table = _counts(spark, _fresh("again"))
    rows = spark.range(10).selectExpr("id k", "1L n")
    assert table.read().isEmpty()
    table.append(rows, 0)
    table.append(rows, 1)
    _counts(spark, table.root).append(rows, 1)
    _same(table.read(), rows.selectExpr("k", "2L n"))


def test_merging_keeps_the_rows_and_deletes_only_own_files(spark):
    root = _fresh("merge")
    rows = spark.range(10).selectExpr("id k", "1L n")
    _counts(spark, root).append(rows, 0)
    table = _counts(spark, root)
    table.merge()
    table.append(rows, 1)
    table.append(rows, 2)
    table.merge()
    assert list_children(spark, root) == ["batch=0", "merged=2"]
    table.append(rows, 3)
    _same(table.read(), rows.selectExpr("k", "4L n"))
    _same(_counts(spark, root).read(), rows.selectExpr("k", "4L n"))
