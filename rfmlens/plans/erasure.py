"""Erases persons from the raw tables and from everything derived from them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import blank_to_null
from rfmlens.operators.cleaning import clean_customers
from rfmlens.plans.refresh import RefreshResult, full_refresh
from rfmlens.plans.storage import join_path, write_parquet
from rfmlens.sources.tables import RawTables

_PERSON = "customer_unique_id"


def without_persons(raw: RawTables, persons: DataFrame) -> RawTables:
    """The raw tables without the persons listed in ``customer_unique_id``, trimmed as clean accounts are.

    All records that name one of them go, and all records of the accounts that belong to one. Orders of
    these accounts stay without their ``customer_id``, so revenue does not change.
    """
    wanted = persons.select(blank_to_null(_PERSON).alias("person")).where("person is not null").distinct()
    accounts = clean_customers(raw.customers).join(wanted, F.col(_PERSON) == F.col("person"), "left_semi").select(F.col("customer_id").alias("erased_id"))
    named = raw.customers.join(wanted, blank_to_null(_PERSON) == F.col("person"), "left_anti")
    customers = named.join(accounts, F.col("customer_id") == F.col("erased_id"), "left_anti")
    marked = raw.orders.join(accounts, F.col("customer_id") == F.col("erased_id"), "left")
    orders = marked.withColumn("customer_id", F.when(F.col("erased_id").isNull(), F.col("customer_id"))).drop("erased_id")
    return replace(raw, customers=customers, orders=orders)


def erase_persons(spark: SparkSession, raw: RawTables, persons: DataFrame, out_dir: str) -> RefreshResult:
    """Write customer records and orders without some persons, then refresh all derived tables from them.

    The raw tables go to ``<out_dir>/raw`` in the layout that a refresh reads, the others to ``out_dir``.
    Swap the folders once this has finished: it fails as a whole if any table cannot be written.
    """
    changed = without_persons(raw, persons)
    stored = {}
    for field, table in (("customers", schemas.CUSTOMERS), ("orders", schemas.ORDERS)):
        path = join_path(out_dir, "raw", f"{table}.parquet")
        write_parquet(getattr(changed, field), path)
        stored[field] = spark.read.parquet(path)
    return full_refresh(spark, replace(raw, **stored), out_dir)
