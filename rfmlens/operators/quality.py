"""Data-quality reports: rows the cleaning step repairs or drops, and inconsistent records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import blank_to_null, parse_amount, parse_wallclock
from rfmlens.sources.tables import RawTables

_PERSON = "customer_unique_id"


def quarantine_bad_rows(raw: RawTables) -> DataFrame:
    """One row per (raw row, defect) with the table name, its first column's value and the reason.

    Each raw table is scanned once; its defects become an array of reason strings per row that
    is exploded, so repeated raw rows give repeated quarantine rows. A column that an export
    lacks has no defects.
    """

    def is_missing(column: str) -> Column:
        return F.col(column).isNull()

    def is_bad_amount(column: str) -> Column:
        return parse_amount(column).isNull()

    checks = {
        schemas.ORDERS: [
            ("bad_purchase_timestamp", schemas.PURCHASE_TS, lambda column: parse_wallclock(column).isNull()),
            ("missing_status", "order_status", is_missing),
            ("missing_customer_id", "customer_id", is_missing),
        ],
        schemas.CUSTOMERS: [("missing_person", _PERSON, lambda column: blank_to_null(column).isNull())],
        schemas.PAYMENTS: [("bad_payment_value", "payment_value", is_bad_amount)],
        schemas.LINES: [("bad_price", "price", is_bad_amount), ("bad_freight", "freight_value", is_bad_amount)],
    }
    parts = []
    for table, df in raw.as_dict().items():
        found = [F.when(is_bad(column), reason) for reason, column, is_bad in checks[table] if column in df.columns]
        reasons = F.filter(F.array(*found).cast("array<string>"), lambda r: r.isNotNull())
        key = F.col(f"`{df.columns[0]}`").cast("string")
        parts.append(df.select(F.lit(table).alias("source_table"), key.alias("record_key"), F.explode(reasons).alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def orphan_orders(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows without a person, with why: no account id, unknown account, or no person id.

    Only the fact rows already lacking a person reach the account-existence check, and the set
    of raw account ids is reduced to distinct ids before the join.
    """
    no_person = facts.where(F.col(_PERSON).isNull())
    known = customers.select("customer_id").distinct().withColumn("_known", F.lit(True))
    return no_person.join(known, "customer_id", "left").select(
        "order_id",
        "customer_id",
        "payment_value",
        F.when(F.col("customer_id").isNull(), "no_customer_id")
        .when(F.col("_known").isNull(), "unknown_customer")
        .otherwise("no_person")
        .alias("reason"),
    )


def unpaid_delivered_orders(delivered: DataFrame, payments: DataFrame) -> DataFrame:
    """Delivered order rows whose order id has no payment row at all."""
    paid = payments.select("order_id").distinct()
    return delivered.join(paid, "order_id", "left_anti")


def payment_item_mismatch(delivered: DataFrame, payments_agg: DataFrame, items_agg: DataFrame) -> DataFrame:
    """Delivered, paid orders with lines whose payment total differs from price plus freight."""
    with_lines = delivered.select("order_id").distinct().join(payments_agg, "order_id").join(items_agg, "order_id")
    diff = F.col("payment_value") - (F.col("total_price") + F.col("total_freight"))
    return with_lines.where(diff != 0).select(
        "order_id", "payment_value", "total_price", "total_freight", diff.cast("decimal(29,2)").alias("difference")
    )


def conflicting_customer_records(customers: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Accounts whose raw records disagree on person, city or state, with the kept record.

    Versions are counted from distinct (account, person, city, state) rows, so exact copies
    collapse map-side before the count.
    """
    versions = (
        customers.select("customer_id", _PERSON, "customer_city", "customer_state")
        .distinct()
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )
    return versions.join(customers_clean, "customer_id").select(
        "customer_id",
        "versions",
        F.col(_PERSON).alias("kept_person"),
        F.col("customer_state").alias("kept_state"),
    )


def multi_state_persons(customers_clean: DataFrame) -> DataFrame:
    """Persons whose clean accounts sit in at least two distinct (exact) states."""
    rows = customers_clean.where(F.col(_PERSON).isNotNull() & F.col("customer_state").isNotNull())
    per_state = rows.groupBy(_PERSON, "customer_state").agg(F.count(F.lit(1)).alias("_accounts"))
    return (
        per_state.groupBy(_PERSON)
        .agg(F.sum("_accounts").cast("bigint").alias("accounts"), F.count(F.lit(1)).alias("states"))
        .where(F.col("states") >= 2)
    )


def repeated_order_rows(orders: DataFrame) -> DataFrame:
    """Order ids with more than one raw row: rows, distinct versions and delivered rows.

    Whole-row copies are first counted per distinct row (map-side combine), then rolled up
    per order id.
    """
    cols = [F.col(f"`{c}`") for c in orders.columns]
    versions = orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    delivered = F.when(F.col("order_status") == "delivered", F.col("_copies")).otherwise(0)
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            F.sum(delivered).cast("bigint").alias("delivered_rows"),
        )
        .where(F.col("row_count") > 1)
    )
