"""Connected components of a membership table, with its rounds written to the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rfmlens.llm.storage import materialize
from rfmlens.plans import linking


def components(members: DataFrame) -> DataFrame:
    """Give every node the same `root` as all nodes that it reaches through shared hubs.

    `members` has one row per (node, hub), both hashes. Returns one row (node, root) per node.
    """
    return linking.components(members, materialize)
