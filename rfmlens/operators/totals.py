"""Per-order sums of payments and of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import amount_or_zero


def _zero():
    return F.lit(0).cast(schemas.MONEY)


def payment_totals(payments: DataFrame) -> DataFrame:
    """Sum of payment amounts per order, repeats included; invalid amounts count as 0.

    A hash aggregate with a map-side partial sum: only one row per order and map task
    crosses the shuffle.
    """
    return (
        payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(amount_or_zero("payment_value")).cast(schemas.MONEY).alias("payment_value"))
    )


def item_totals(lines: DataFrame) -> DataFrame:
    """Sum of line prices and freight per order.

    Without a freight column freight is 0; without a price column the result is an empty
    table with the same three typed columns.
    """
    if "price" not in lines.columns:
        return lines.select(
            F.col("order_id").cast("string").alias("order_id"),
            _zero().alias("total_price"),
            _zero().alias("total_freight"),
        ).limit(0)
    freight = (
        F.sum(amount_or_zero("freight_value")).cast(schemas.MONEY)
        if "freight_value" in lines.columns
        else _zero()
    )
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(amount_or_zero("price")).cast(schemas.MONEY).alias("total_price"),
            freight.alias("total_freight"),
        )
    )
