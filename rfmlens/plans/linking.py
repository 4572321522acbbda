"""Finds persons who are probably one, because their ids share customer accounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.functions import blank_to_null

_PERSON = "customer_unique_id"


def components(members: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give every node the lowest node that it reaches through shared hubs: (node, root).

    ``members`` has one row per ``node`` and ``hub``. A hub stands for any number of nodes that belong
    together, so no pairs are formed. Each round merges every label into the lowest one that it shares
    a hub with, and drops the hubs whose nodes agree. If the order of nodes is unrelated to their links,
    as with hashes and random ids, the rounds grow with the logarithm of the longest chain. ``store``
    writes what the next round reads several times.
    """
    roots = members.select("node", F.col("node").alias("root")).distinct()
    live = members.select(F.col("node").alias("label"), "hub").distinct()
    while True:
        lowest = live.groupBy("hub").agg(F.min("label").alias("low"), F.max("label").alias("high"))
        live = store(live.join(lowest.where("low < high").drop("high"), "hub"))
        if live.isEmpty():
            return roots
        parents = store(live.groupBy("label").agg(F.min("low").alias("parent")))
        live = live.join(parents, "label").select(F.col("parent").alias("label"), "hub").distinct()
        moved = parents.select(F.col("label").alias("root"), "parent")
        roots = store(roots.join(moved, "root", "left").select("node", F.coalesce("parent", "root").alias("root")))


def linked_persons(customers: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Person ids that some account is recorded with together, joined into groups over chains of links.

    One row per id that is linked to another: its group's lowest id, the number of ids in the group, and
    the accounts that it shares. Ids are trimmed first, and empty ones link nothing.
    """
    recorded = customers.select(F.col("customer_id").alias("hub"), blank_to_null(_PERSON).alias("node")).where("hub is not null and node is not null")
    recorded = recorded.distinct()
    shared = recorded.groupBy("hub").agg(F.count(F.lit(1)).alias("persons")).where("persons > 1").select("hub")
    members = store(recorded.join(shared, "hub", "left_semi"))
    groups = store(components(members, store))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("group_persons"))
    accounts = members.groupBy("node").agg(F.count(F.lit(1)).alias("shared_accounts"))
    return groups.join(sizes, "root").join(accounts, "node").select(
        F.col("node").alias(_PERSON), F.col("root").alias("group_id"), "group_persons", "shared_accounts"
    )
