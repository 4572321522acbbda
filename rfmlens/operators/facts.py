"""The order fact table: one row per paid, delivered order row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.operators.cleaning import clean_customers, delivered_orders
from rfmlens.operators.totals import item_totals, payment_totals
from rfmlens.sources.tables import RawTables


def _zero():
    return F.lit(0).cast(schemas.MONEY)


def assemble_order_facts(
    delivered: DataFrame,
    customers_clean: DataFrame,
    payments_agg: DataFrame,
    items_agg: DataFrame,
) -> DataFrame:
    """Join delivered order rows to per-order totals and to the clean customer table.

    Both per-order tables are already hash-partitioned on ``order_id`` by their own
    aggregation, so the two ``order_id`` joins share one exchange of the order rows. The inner
    join to payments drops unpaid orders. The account lookup is a many-to-one left join on
    ``customer_id``. Adaptive execution splits the partition of the guest account, or
    broadcasts the customer side when its measured size allows. A query that reads no customer
    column drops this join, since the clean customers have one row per account.
    """
    by_order = delivered.join(payments_agg, "order_id", "inner").join(items_agg, "order_id", "left")
    facts = by_order.join(customers_clean, "customer_id", "left")
    return facts.select(
        "order_id",
        "customer_id",
        schemas.PURCHASE_TS,
        "payment_value",
        "customer_unique_id",
        "customer_state",
        F.coalesce("total_price", _zero()).alias("total_price"),
        F.coalesce("total_freight", _zero()).alias("total_freight"),
    )


def order_facts(raw: RawTables) -> DataFrame:
    """Clean and join the four raw exports into the order fact table."""
    return assemble_order_facts(
        delivered_orders(raw.orders),
        clean_customers(raw.customers),
        payment_totals(raw.payments),
        item_totals(raw.lines),
    )
