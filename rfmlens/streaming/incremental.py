"""Structured Streaming jobs that keep stored tables current as raw rows arrive.

Each micro-batch appends its own rows, reduced to the needed columns, and neither reads nor rewrites
what is stored. Readers combine the appended rows: payments and lines by sums, account records by
the earliest export. So it makes no difference which of an order's rows comes first, how late it is,
or how the rows are cut into batches. A late account record changes one row, not all of its orders.
A stream keeps no state but its offsets, and a batch that runs again replaces what it appended.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rfmlens import schemas
from rfmlens.functions import amount_or_zero, blank_to_null, parse_wallclock
from rfmlens.operators.cleaning import DELIVERED, delivered_orders
from rfmlens.operators.facts import assemble_order_facts
from rfmlens.operators.operations import revenue_restatements
from rfmlens.operators.reports import daily_trend
from rfmlens.operators.scoring import rfm_metrics, score_customers
from rfmlens.operators.upserts import pick_per_key
from rfmlens.plans.storage import ChangeTable, VersionedTable, join_path
from rfmlens.sources.tables import RawTables
from rfmlens.streaming.quartiles import LiveQuartiles

_PERSON = "customer_unique_id"


def _sum_per_order(*columns: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy("order_id").agg(*[F.sum(c).cast(schemas.MONEY).alias(c) for c in columns])


def _paid(payments: DataFrame, *more: Column) -> DataFrame:
    return payments.where("order_id is not null").select("order_id", amount_or_zero("payment_value").alias("payment_value"), *more)


def _priced(lines: DataFrame) -> DataFrame:
    """Price and freight of every line; both are 0 without a price column."""
    def amount(column: str):
        return amount_or_zero(column) if {"price", column} <= set(lines.columns) else F.lit(0).cast(schemas.MONEY)

    return lines.where("order_id is not null").select("order_id", amount("price").alias("total_price"), amount("freight_value").alias("total_freight"))


def _recorded(records: DataFrame) -> DataFrame:
    return records.select("customer_id", blank_to_null(_PERSON).alias(_PERSON), "customer_state", "ingest_seq")


def payments_table(spark: SparkSession, root: str) -> ChangeTable:
    """Payment total per order."""
    return ChangeTable(spark, root, f"order_id string, payment_value {schemas.MONEY}", _sum_per_order("payment_value"))


def accounts_table(spark: SparkSession, root: str) -> ChangeTable:
    """The earliest exported record of every account, with its ``ingest_seq``."""
    schema = "customer_id string, customer_unique_id string, customer_state string, ingest_seq bigint"
    return ChangeTable(spark, root, schema, lambda rows: pick_per_key(rows, "customer_id", "ingest_seq", "min"))


def latest_orders_table(spark: SparkSession, root: str) -> ChangeTable:
    """The latest version of every order, with all columns as given."""
    return ChangeTable(spark, root, schemas.RAW_SCHEMAS[schemas.ORDERS], lambda rows: pick_per_key(rows, "order_id", "ingested_at", "max"))


def follow(stream: DataFrame, table: ChangeTable, checkpoint: str, prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> StreamingQuery:
    """Start appending everything that has arrived in a stream to a table."""
    return (
        prepare(stream)
        .writeStream.foreachBatch(table.append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def payment_totals_stream(payments: DataFrame, table_root: str, checkpoint: str) -> ChangeTable:
    """Keep ``(order_id, payment_value)`` current from a stream of payment rows."""
    table = payments_table(payments.sparkSession, table_root)
    follow(payments, table, checkpoint, _paid).awaitTermination()
    return table


def customer_dim_upsert(records: DataFrame, table_root: str, checkpoint: str) -> ChangeTable:
    """Keep the clean accounts current from customer records that arrive in any order."""
    table = accounts_table(records.sparkSession, table_root)
    follow(records, table, checkpoint, _recorded).awaitTermination()
    return table


def order_status_upsert(orders: DataFrame, table_root: str, checkpoint: str) -> ChangeTable:
    """Keep the latest version of every order current from a stream of order rows."""
    table = latest_orders_table(orders.sparkSession, table_root)
    follow(orders, table, checkpoint).awaitTermination()
    return table


class LiveTables:
    """Order facts, and what is derived from them, over four raw tables that stream in."""

    def __init__(self, spark: SparkSession, root: str):
        self.orders = ChangeTable(spark, join_path(root, "orders"), "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz", lambda rows: rows)
        self.payments = payments_table(spark, join_path(root, "payments"))
        lines = f"order_id string, total_price {schemas.MONEY}, total_freight {schemas.MONEY}"
        self.lines = ChangeTable(spark, join_path(root, "lines"), lines, _sum_per_order("total_price", "total_freight"))
        self.accounts = accounts_table(spark, join_path(root, "accounts"))
        self.metrics = VersionedTable(spark, join_path(root, "person_metrics"))
        self.scored = VersionedTable(spark, join_path(root, "rfm"))
        self.daily = VersionedTable(spark, join_path(root, "daily_trend"))
        self.quartiles = LiveQuartiles(self.orders, self.payments, self.accounts, join_path(root, "quartiles"))

    def facts(self) -> DataFrame:
        """The order facts of everything that has arrived."""
        return assemble_order_facts(self.orders.read(), self.accounts.read().drop("ingest_seq"), self.payments.read(), self.lines.read())

    def merge(self) -> None:
        """Combine what many small batches appended. Quartiles, if kept, take it in first."""
        if self.quartiles.started():
            self.quartiles.update()
            self.quartiles.merge()
        for table in (self.orders, self.payments, self.lines, self.accounts):
            table.merge()

    def publish_scores(self) -> DataFrame:
        """Write the scored persons anew: one late purchase can move the snapshot and thereby every score."""
        version = _next(self.scored)
        return self.scored.commit(score_customers(self.metrics.commit(rfm_metrics(self.facts()), version)), version)

    def publish_daily_trend(self) -> DataFrame:
        """Write revenue and orders of every purchase day anew."""
        return self.daily.commit(daily_trend(self.facts()), _next(self.daily))


class RevenueHistory:
    """How each day of arrivals changed the daily trend, over streams of orders and payments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.orders = ChangeTable(spark, join_path(root, "orders"), f"order_id string, {schemas.PURCHASE_TS} timestamp_ntz, arrival_date date", lambda rows: rows)
        self.payments = ChangeTable(spark, join_path(root, "payments"), f"order_id string, payment_value {schemas.MONEY}, arrival_date date", lambda rows: rows)
        changes = f"arrival_date date, order_date date, Revenue_change {schemas.TOTAL_MONEY}, Orders_change bigint"
        self.closed = ChangeTable(spark, join_path(root, "restatements"), changes, lambda rows: rows)

    def close_days(self, until: _dt.date) -> None:
        """Append the changes of all arrival days before ``until``, except those already stored.

        Call it when these days are complete. What is stored of earlier days is never touched.
        """
        last = self.closed.read().agg(F.max("arrival_date")).first()[0]
        days = revenue_restatements(self.orders.read(), self.payments.read()).where(F.col("arrival_date") < until)
        self.closed.append(days if last is None else days.where(F.col("arrival_date") > last), until.toordinal())


def revenue_history(orders: DataFrame, payments: DataFrame, root: str, checkpoint: str) -> RevenueHistory:
    """Take in all order and payment rows that have arrived, with their day of arrival."""
    history = RevenueHistory(orders.sparkSession, root)
    arrived = F.to_date("ingested_at").alias("arrival_date")
    queries = [
        follow(orders, history.orders, join_path(checkpoint, "orders"), lambda rows: rows.where(F.col("order_status") == DELIVERED).select(
            "order_id", parse_wallclock(schemas.PURCHASE_TS).alias(schemas.PURCHASE_TS), arrived
        )),
        follow(payments, history.payments, join_path(checkpoint, "payments"), lambda rows: _paid(rows, arrived)),
    ]
    for query in queries:
        query.awaitTermination()
    return history


def _next(table: VersionedTable) -> int:
    return max(table.versions(), default=-1) + 1


def live_refresh(raw: RawTables, root: str, checkpoint: str) -> LiveTables:
    """Take in all rows that have arrived in the four raw streams since the last run.

    The streams run side by side and keep their progress apart in ``checkpoint``. Customer records need
    ``ingest_seq``, since a stream has no order of rows.
    """
    store = LiveTables(raw.orders.sparkSession, root)
    queries = [
        follow(raw.orders, store.orders, join_path(checkpoint, "orders"), delivered_orders),
        follow(raw.payments, store.payments, join_path(checkpoint, "payments"), _paid),
        follow(raw.lines, store.lines, join_path(checkpoint, "lines"), _priced),
        follow(raw.customers, store.accounts, join_path(checkpoint, "accounts"), _recorded),
    ]
    for query in queries:
        query.awaitTermination()
    return store


def read_stream_folder(spark: SparkSession, folder: str, schema: str, files_per_batch: int = 16) -> DataFrame:
    """A streaming DataFrame over Parquet files arriving in ``folder``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
