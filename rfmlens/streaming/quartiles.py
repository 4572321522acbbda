"""Score quartiles that follow live tables by what changed, without counting all persons again.

How many persons have each value of a metric is stored, and so are the rows of each range of values.
An update finds the persons whom new orders, payments or account records touch. It takes their
former values out of the counts and puts the present ones in. Orders are summed up per account, so
another order of the guest account adds to one row and does not read its earlier orders.

Recency changes for everyone whenever a later purchase arrives. The last purchase is therefore what is
counted, and only the values at the quartiles are turned into days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import to_cents
from rfmlens.functions.timestamps import seconds_between
from rfmlens.operators.quantiles import buckets_at_quantiles, count_values, interpolate, values_at_ranks
from rfmlens.operators.scoring import METRICS, quartile_rows, wallclock_literal
from rfmlens.plans.storage import ChangeTable, join_path

_PERSON = "customer_unique_id"
_EPOCH = _dt.datetime(1970, 1, 1)
_DAY = 86_400


def _add_up(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.max("last").alias("last"), F.sum("orders").alias("orders"), F.sum("paid").cast(schemas.MONEY).alias("paid")
    )


def _then_and_now(table: ChangeTable, then: int, now: int) -> DataFrame:
    """The rows up to two batches, marked with ``state`` -1 and 1, so that sums over both give the change."""
    rows = table.rows(until=now).withColumn("state", F.lit(1))
    return rows if then < 0 else rows.union(table.rows(until=then).withColumn("state", F.lit(-1)))


class LiveQuartiles:
    """Exact quartiles of Recency, Frequency and Monetary over live orders, payments and accounts."""

    def __init__(self, orders: ChangeTable, payments: ChangeTable, accounts: ChangeTable, root: str):
        self.orders, self.payments, self.accounts = orders, payments, accounts
        spark = orders.spark
        self.sums = ChangeTable(spark, join_path(root, "account_sums"), f"customer_id string, last timestamp_ntz, orders bigint, paid {schemas.MONEY}", lambda rows: _add_up(rows, "customer_id"))
        self.values = ChangeTable(
            spark, join_path(root, "values"), "metric string, c bigint, v decimal(28,0), cnt bigint",
            lambda rows: rows.groupBy("metric", "c", "v").agg(F.sum("cnt").alias("cnt")).where("cnt != 0"),
        )
        self.buckets = ChangeTable(
            spark, join_path(root, "buckets"), "metric string, c bigint, bc bigint",
            lambda rows: rows.groupBy("metric", "c").agg(F.sum("bc").alias("bc")).where("bc != 0"),
        )
        # Written last, so an update that broke off runs again from the same state.
        self.progress = ChangeTable(
            spark, join_path(root, "progress"), "orders bigint, payments bigint, accounts bigint, latest timestamp_ntz",
            lambda rows: rows.agg(*[F.max(c).alias(c) for c in ("orders", "payments", "accounts", "latest")]),
        )

    def started(self) -> bool:
        return self.progress.last_batch() >= 0

    def update(self) -> None:
        """Take in everything that has arrived since the last update."""
        state = self.progress.read().first()
        taken = [-1 if state[t] is None else state[t] for t in ("orders", "payments", "accounts")]
        now = [t.last_batch() for t in (self.orders, self.payments, self.accounts)]
        if taken == now:
            return
        number = self.progress.last_batch() + 1
        self.sums.append(self._new_sums(taken, now), number)
        changed = self.sums.rows(number - 1, number)
        self.values.append(self._new_counts(changed, taken[2], now[2], number), number)
        counts = self.values.rows(number - 1, number)
        self.buckets.append(counts.groupBy("metric", "c").agg(F.sum("cnt").alias("bc")), number)
        batches = [F.lit(n).cast("bigint").alias(t) for n, t in zip(now, ("orders", "payments", "accounts"), strict=True)]
        self.progress.append(changed.agg(F.max("last").alias("latest")).select(*batches, "latest"), number)

    def _new_sums(self, taken: list[int], now: list[int]) -> DataFrame:
        """What the orders with new rows or payments add to their accounts."""
        touched = self.orders.rows(taken[0], now[0]).select("order_id").union(self.payments.rows(taken[1], now[1]).select("order_id")).distinct()

        payments = _then_and_now(self.payments, taken[1], now[1]).join(touched, "order_id", "left_semi")
        payments = payments.groupBy("order_id", "state").agg(F.sum("payment_value").alias("paid"))
        orders = _then_and_now(self.orders, taken[0], now[0]).join(payments, ["order_id", "state"])
        return _add_up(orders.select(
            "customer_id", F.col(schemas.PURCHASE_TS).alias("last"), F.col("state").cast("bigint").alias("orders"), (F.col("paid") * F.col("state")).alias("paid")
        ), "customer_id")

    def _new_counts(self, changed: DataFrame, taken: int, now: int, number: int) -> DataFrame:
        """How the counts per value change with the persons of changed accounts."""
        records = self.accounts.rows(until=now)
        accounts = changed.select("customer_id").union(self.accounts.rows(taken, now).select("customer_id")).distinct()
        persons = records.join(accounts, "customer_id", "left_semi").where(F.col(_PERSON).isNotNull()).select(_PERSON).distinct()
        theirs = records.join(persons, _PERSON, "left_semi").select("customer_id").distinct()

        accounts = _then_and_now(self.accounts, taken, now).join(theirs, "customer_id", "left_semi")
        accounts = accounts.groupBy("customer_id", "state").agg(F.min_by(_PERSON, "ingest_seq").alias(_PERSON))
        sums = _add_up(_then_and_now(self.sums, number - 1, number).join(theirs, "customer_id", "left_semi"), "customer_id", "state")
        metrics = _add_up(accounts.join(persons, _PERSON, "left_semi").join(sums, ["customer_id", "state"]), _PERSON, "state").select(
            (-seconds_between("last", wallclock_literal(_EPOCH))).alias("Recency"), F.col("orders").alias("Frequency"), to_cents("paid").alias("Monetary"), "state"
        )
        return count_values(metrics, METRICS, F.col("state")).where("cnt != 0").select("metric", "c", "v", "cnt")

    def read(self) -> DataFrame:
        """Three rows ``(metric, q25, q50, q75)`` as of the last update, null where there is no value.

        Only values in the few ranges that hold a quartile are added up.
        """
        hit = buckets_at_quantiles(self.buckets.read())
        ranges = [r["c"] for r in hit.select("c").distinct().collect()]
        located = values_at_ranks(self.values.read().where(F.col("c").isin(ranges)), hit)
        latest = self.progress.read().first()["latest"] or _EPOCH
        snapshot = int((latest - _EPOCH).total_seconds()) + _DAY
        days = F.transform_values("at", lambda _, v: F.floor((v + snapshot).cast("bigint") / _DAY).cast("decimal(28,0)"))
        return quartile_rows(interpolate(located.withColumn("at", F.when(F.col("metric") == "Recency", days).otherwise(F.col("at")))))

    def merge(self) -> None:
        """Combine what many updates appended. Not while an update runs."""
        for table in (self.sums, self.values, self.buckets, self.progress):
            table.merge()
