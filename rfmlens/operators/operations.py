"""Reports on how the shop runs: deliveries, sellers, late rows, and where the money goes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.functions import amount_or_zero, parse_wallclock, seconds_between
from rfmlens.operators.cleaning import DELIVERED
from rfmlens.operators.upserts import pick_per_key

_PERSON = "customer_unique_id"
IN_HOUSE_SELLER = "5e11e7000000000000000000000beef1"
_DAY = 24 * 60 * 60


def delivery_performance(orders: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, how many came late, and the mean days they took.

    Takes the latest version of each order. An order is late when it is delivered on a calendar date
    after the estimated one. Unknown accounts and states form the null row.
    """
    columns = ["customer_id", "order_status", schemas.PURCHASE_TS, "order_delivered_customer_date", "order_estimated_delivery_date"]
    latest = pick_per_key(orders, "order_id", "ingested_at", "max", ["order_id", *columns]).where(F.col("order_status") == DELIVERED)
    bought, arrived, promised = (parse_wallclock(c) for c in columns[2:])
    timed = latest.select(
        "customer_id", seconds_between(arrived, bought).alias("seconds"), (F.to_date(arrived) > F.to_date(promised)).alias("late")
    ).where("seconds is not null and late is not null")
    states = timed.join(customers_clean.select("customer_id", "customer_state"), "customer_id", "left").groupBy("customer_state")
    return states.agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("late")).alias("late_orders"), F.sum("seconds").cast("double").alias("seconds")
    ).select(
        "customer_state", "orders", "late_orders", (F.col("late_orders") / F.col("orders")).alias("late_share"),
        (F.col("seconds") / F.col("orders") / _DAY).alias("mean_days"),
    )


def seller_concentration(lines: DataFrame, delivered: DataFrame, payments: DataFrame, in_house: str = IN_HOUSE_SELLER) -> DataFrame:
    """Each seller's lines and revenue, and their shares, over the lines of delivered and paid orders.

    Repeated lines count each time. The totals are one row, summed over the sellers.
    """
    fact_orders = delivered.select("order_id").join(payments.select("order_id"), "order_id", "left_semi").distinct()
    sellers = lines.join(fact_orders, "order_id", "left_semi").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(amount_or_zero("price")).cast(schemas.TOTAL_MONEY).alias("revenue")
    )
    totals = sellers.agg(F.sum("line_count").cast("double").alias("all_lines"), F.sum("revenue").cast("double").alias("all_revenue"))
    return sellers.crossJoin(F.broadcast(totals)).select(
        "seller_id",
        "line_count",
        "revenue",
        F.try_divide(F.col("line_count").cast("double"), F.col("all_lines")).alias("line_share"),
        F.try_divide(F.col("revenue").cast("double"), F.col("all_revenue")).alias("revenue_share"),
        F.coalesce(F.col("seller_id") == in_house, F.lit(False)).alias("is_in_house"),
    )


def products_bought_together(lines: DataFrame, delivered: DataFrame, payments: DataFrame) -> DataFrame:
    """For every two products that a delivered and paid order holds: how many do, and how unusual that is.

    ``share`` is the part of the product's orders that also hold the other one, and ``lift`` compares it
    with the other one's part of all orders. An order counts once per product, however many lines it has.
    """
    fact_orders = delivered.select("order_id").join(payments.select("order_id"), "order_id", "left_semi").distinct()
    held = lines.where("product_id is not null").join(fact_orders, "order_id", "left_semi").select("order_id", "product_id").distinct()
    others = held.withColumnRenamed("product_id", "other_product_id")
    pairs = held.join(others, "order_id").where("product_id != other_product_id").groupBy("product_id", "other_product_id").agg(
        F.count(F.lit(1)).alias("orders_together")
    )
    sizes = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    other_sizes = sizes.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    everything = held.agg(F.count_distinct("order_id").alias("all_orders"))
    share = F.col("orders_together") / F.col("orders")
    return pairs.join(sizes, "product_id").join(other_sizes, "other_product_id").crossJoin(F.broadcast(everything)).select(
        "product_id", "other_product_id", "orders_together", share.alias("share"), (share / (F.col("other_orders") / F.col("all_orders"))).alias("lift")
    )


def revenue_restatements(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """How the rows that arrived on each day changed the daily trend of earlier purchases.

    ``orders`` are delivered rows with ``arrival_date``, ``payments`` amounts with theirs. A payment counts
    for an order row from the day when both are there, and the row itself from the day when it and the
    order's first payment are. Both follow from one join by order, whatever the order of arrival. Payments
    of an order that arrive on one day are summed first.
    """
    rows = orders.where(F.col(schemas.PURCHASE_TS).isNotNull()).select(
        "order_id", F.to_date(schemas.PURCHASE_TS).alias("order_date"), F.col("arrival_date").alias("row_date")
    )
    paid = payments.groupBy("order_id", F.col("arrival_date").alias("paid_date")).agg(F.sum("payment_value").alias("paid"))
    first = F.min("paid_date").over(Window.partitionBy("order_id")) == F.col("paid_date")
    changes = rows.join(paid.withColumn("is_first", first), "order_id").groupBy(F.greatest("row_date", "paid_date").alias("arrival_date"), "order_date")
    return changes.agg(
        F.sum("paid").cast(schemas.TOTAL_MONEY).alias("Revenue_change"), F.count_if(F.col("is_first")).alias("Orders_change")
    ).where("Revenue_change != 0 or Orders_change != 0")


def late_arrivals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Order and payment rows per whole days between purchase and arrival, rounded down.

    A payment's purchase time is the earliest valid one of its order; rows without any form a null
    band. ``later_rows`` counts the rows of the same table that took longer: what a job that stops
    waiting after ``delay_days`` would miss.
    """
    order_rows = orders.select("order_id", "ingested_at", parse_wallclock(schemas.PURCHASE_TS).alias("bought"))
    purchases = order_rows.groupBy("order_id").agg(F.min("bought").alias("bought"))
    payment_rows = payments.select("order_id", "ingested_at").join(purchases, "order_id", "left")
    rows = order_rows.withColumn("table_name", F.lit(schemas.ORDERS)).unionByName(payment_rows.withColumn("table_name", F.lit(schemas.PAYMENTS)))
    delay = F.floor(seconds_between("ingested_at", "bought") / _DAY).cast("int")
    bands = rows.groupBy("table_name", delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("row_count"))
    longer = Window.partitionBy("table_name").orderBy(F.col("delay_days").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    later = F.when(F.col("delay_days").isNotNull(), F.coalesce(F.sum("row_count").over(longer), F.lit(0)))
    return bands.select("table_name", "delay_days", "row_count", later.alias("later_rows"))


def revenue_reconciliation(orders: DataFrame, payments: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Paid orders by what became of their money: unknown or undelivered order, no person, or scored.

    ``paid`` counts each order's payments once, ``reported`` once per fact row of the order. Order and
    payment rows are brought together as one tagged table, so a single grouping by order decides.
    """
    persons = customers_clean.where(F.col(_PERSON).isNotNull()).select("customer_id", F.lit(1).alias("has_person"))
    status = F.col("order_status") if "order_status" in orders.columns else F.lit(DELIVERED)
    order_rows = orders.select("order_id", "customer_id", F.coalesce(status == DELIVERED, F.lit(False)).cast("int").alias("fact_rows"))
    order_rows = order_rows.join(persons, "customer_id", "left").select(
        "order_id", F.lit(1).alias("order_rows"), "fact_rows", (F.col("fact_rows") * F.coalesce("has_person", F.lit(0))).alias("scored_rows")
    )
    payment_rows = payments.select("order_id", F.lit(1).alias("payment_rows"), amount_or_zero("payment_value").alias("paid"))
    per_order = (
        order_rows.unionByName(payment_rows, allowMissingColumns=True)
        .where("order_id is not null")
        .groupBy("order_id")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("order_rows", "fact_rows", "scored_rows", "payment_rows", "paid")])
        .where("payment_rows > 0")
    )
    outcome = (
        F.when(F.col("order_rows") == 0, "unknown_order").when(F.col("fact_rows") == 0, "not_delivered")
        .when(F.col("scored_rows") == 0, "no_person").otherwise("scored")
    )
    return per_order.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("payment_rows").alias("payment_rows"),
        F.sum("paid").cast(schemas.TOTAL_MONEY).alias("paid"),
        F.sum(F.col("paid") * F.col("fact_rows")).cast(schemas.TOTAL_MONEY).alias("reported"),
    )
