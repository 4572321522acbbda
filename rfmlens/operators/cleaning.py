"""Cleaning of the raw customer and order exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import blank_to_null, parse_wallclock

CANCELLED_STATUSES = ("canceled", "unavailable")
FULFILMENT_STATUSES = ("delivered", "shipped", "invoiced")
DELIVERED = "delivered"


def first_per_key(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """Keep, per ``key``, the row with the smallest ``order`` value.

    Implemented as a hash aggregate of ``min_by`` over a struct of the wanted columns, so each
    map task reduces its rows per key before the shuffle and a hot key never lands whole on one
    task. Nulls in the winning row survive because the whole row travels as one struct.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != key])
    picked = df.groupBy(key).agg(F.min_by(payload, F.col(order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in columns if c != key])


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per account: its earliest exported record, with the person id trimmed.

    The person id loses leading and trailing Unicode white space and becomes null when
    nothing is left; the state is kept exactly as exported. Records without ``ingest_seq``
    count in the order of their files and of the rows in them, so they must come straight from
    a file source.
    """
    if "ingest_seq" not in customers.columns:
        place = F.struct("_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id())
        customers = customers.withColumn("ingest_seq", place)
    first = first_per_key(
        customers,
        "customer_id",
        "ingest_seq",
        ["customer_id", "customer_unique_id", "customer_state"],
    )
    return first.select(
        "customer_id",
        blank_to_null("customer_unique_id").alias("customer_unique_id"),
        "customer_state",
    )


def parse_order_timestamps(orders: DataFrame) -> DataFrame:
    """Parse whichever of the five order timestamp columns exist; bad text becomes null."""
    present = [c for c in schemas.ORDER_TIMESTAMPS if c in orders.columns]
    keep = [c for c in ("order_id", "customer_id", "order_status") if c in orders.columns]
    return orders.select(*keep, *[parse_wallclock(c).alias(c) for c in present])


def _status(orders: DataFrame) -> Column | None:
    return F.col("order_status") if "order_status" in orders.columns else None


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parsed orders without the canceled and unavailable ones; a null status stays.

    Without a status column nothing is filtered.
    """
    parsed = parse_order_timestamps(orders)
    status = _status(parsed)
    if status is None:
        return parsed
    return parsed.where(status.isNull() | ~status.isin(*CANCELLED_STATUSES))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'delivered': order, account and parsed purchase time.

    The status filter runs on the raw text, so it reaches the scan as a pushed filter.
    """
    status = _status(orders)
    kept = orders if status is None else orders.where(status == DELIVERED)
    return kept.select(
        "order_id", "customer_id", parse_wallclock(schemas.PURCHASE_TS).alias(schemas.PURCHASE_TS)
    )


def fulfilment_orders(orders: DataFrame) -> DataFrame:
    """Parsed rows whose status is exactly delivered, shipped or invoiced."""
    status = _status(orders)
    kept = orders if status is None else orders.where(status.isin(*FULFILMENT_STATUSES))
    return parse_order_timestamps(kept)
