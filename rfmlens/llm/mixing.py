"""Mixes sources to target weights by balanced sampling of whole documents.

Each source gets a target number of words. Where the target is a share of the source, every
document is in the mix with that probability; where it is more, every document is repeated as
often as it fits and the rest is sampled. The cube method draws the sample: it moves the
probabilities of three documents at a time along the line that changes neither their total
words nor their number, until all but two are 0 or 1. Those two and a dozen others land together:
they are rounded to the combination that keeps the total closest.

The work runs in blocks of bounded size. What a block leaves undecided goes to the next round,
so a source of any size needs a handful of rounds, and a large source is spread over many blocks.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.storage import materialize, small_side

#: Documents in a block on average.
BLOCK_ROWS = 2048
#: Documents of all sizes that the last block of a source keeps for the landing.
LANDING_ROWS = 12
_NEAR = 1e-9


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: (source, source_size, n_docs, target).

    Sources in the order of their names, null last, take the weights in turn. Together they get
    `share` times all words. No source gives more than `most` times its own words; what it cannot
    give is shared by weight among the others. One task handles this table of one row per source.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.isnull("source"), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    # Sources reach their limit in the order of limit per weight. Each row tells what one unit of
    # weight gets if exactly the sources before it are at their limit; the first source that stays
    # below its own limit tells what all the sources below theirs get.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.isnull("source"), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    sources = sources.withColumn("limit", most * F.col("source_size")).withColumn(
        "per_weight", left / F.sum("weight").over(onwards)
    )
    below = F.when(F.col("per_weight") * F.col("weight") < F.col("limit"), F.col("per_weight"))
    target = F.least(F.col("limit"), F.coalesce(F.max(below).over(everything) * F.col("weight"), F.col("limit")))
    return sources.select("source", "source_size", "n_docs", target.alias("target"))


def cube_flight(sizes: list[int], chances: list[float], draw: random.Random) -> list[float]:
    """Move the chances to 0 or 1, keeping the total of chance times size and of the chances.

    At most two chances stay in between. Documents should come in falling order of size, so that
    these are small ones.
    """
    chances = list(chances)
    active: list[int] = []
    for new in range(len(chances)):
        if _NEAR < chances[new] < 1 - _NEAR:
            active.append(new)
        while len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
            up = min(((1 - chances[i]) if w > 0 else chances[i]) / abs(w) for i, w in zip(active, way, strict=True) if w)
            down = min((chances[i] if w > 0 else (1 - chances[i])) / abs(w) for i, w in zip(active, way, strict=True) if w)
            step = up if draw.random() * (up + down) < down else -down
            for i, w in zip(active, way, strict=True):
                chances[i] += step * w
            active = [i for i in active if _NEAR < chances[i] < 1 - _NEAR]
    return [float(round(x)) if min(x, 1 - x) <= _NEAR else x for x in chances]


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Round the last open chances to the combination that keeps the total words closest."""
    chances = list(chances)
    open_ = [i for i, x in enumerate(chances) if 0 < x < 1]
    if open_:
        picks = (np.arange(2 ** len(open_))[:, None] >> np.arange(len(open_))) & 1
        words, wanted = np.array(sizes)[open_], np.array(chances)[open_]
        missed = np.abs(picks @ words - wanted @ words) + np.abs(picks.sum(axis=1) - wanted.sum()) / 1000
        for i, pick in zip(open_, picks[missed.argmin()], strict=True):
            chances[i] = float(pick)
    return chances


def _sample_block(seed: int) -> Callable[[pa.Table], pa.Table]:
    def sample(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("order", "ascending")])
        sizes, chances = block["size"].to_pylist(), block["chance"].to_pylist()
        draw = random.Random(seed ^ block["order"][0].as_py())
        if block["parts"][0].as_py() == 1:
            kept = set(range(0, len(sizes), math.ceil(len(sizes) / LANDING_ROWS)))
            flown = [i for i in range(len(sizes)) if i not in kept]
            moved = list(chances)
            for i, chance in zip(flown, cube_flight([sizes[i] for i in flown], [chances[i] for i in flown], draw), strict=True):
                moved[i] = chance
            moved = land(sizes, moved)
        else:
            moved = cube_flight(sizes, chances, draw)
        return block.set_column(block.schema.get_field_index("chance"), "chance", pa.array(moved, type=pa.float64()))

    return sample


def plan_mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17
) -> DataFrame:
    """Decide how often each document is in the mix.

    Reads `doc_id`, `source` and `text`; `source_targets` explains the weights. Returns one row per
    document row: `doc_id`, `source`, `text_key` (a hash of the text), `size` (words; 0 for null),
    `source_size`, `target` (words wanted from its source), `copies` and `taken` (copies times
    size). The words taken from a source differ from its target by less than one document.
    The same rows give the same plan, wherever they are stored. A document without words can be in
    the mix but adds nothing to it.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), size.alias("size"))
    same = rows.groupBy("doc_id", "source", "text_key", "size").agg(F.count("*").alias("rows"))
    units = materialize(same.withColumn("repeat", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("rows"))

    targets = materialize(source_targets(units, weights, share, most).withColumnRenamed("source", "of_source"))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        units.join(small_side(targets), F.col("source").eqNullSafe(F.col("of_source")))
        .select(
            *units.columns, "source_size", "target", F.floor(times).cast("int").alias("whole"), (times - F.floor(times)).alias("chance"),
            F.ceil(F.col("n_docs") / BLOCK_ROWS).cast("int").alias("parts"),
            F.xxhash64("doc_id", "text_key", "repeat").alias("order"),
        )
    )
    most_parts = math.ceil((targets.agg(F.max("n_docs")).first()[0] or 1) / BLOCK_ROWS)
    decided, last = [], False
    while not last:
        last = most_parts == 1
        moved = units.withColumn("block", F.pmod("order", "parts")).groupBy("source", "block")
        moved = materialize(moved.applyInArrow(_sample_block(seed), units.withColumn("block", F.lit(0).cast("long")).schema))
        units = moved.where("chance > 0 and chance < 1").drop("block")
        decided.append(moved.drop("block").where("chance in (0, 1)"))
        # A block leaves two undecided documents at most.
        units = units.withColumn("parts", F.ceil(2 * F.col("parts") / BLOCK_ROWS).cast("int"))
        most_parts = math.ceil(2 * most_parts / BLOCK_ROWS)
    copies = F.col("whole") + F.col("chance").cast("int")
    return reduce(DataFrame.unionByName, decided).select(
        "doc_id", "source", "text_key", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def take_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents of the mix, with the columns of `docs` and the number of `copies` of each.

    `plan` comes from `plan_mix` over the same documents. Rows that the plan leaves out are gone.
    A column `copies` of `docs` is replaced.
    """
    keys = ["mix_doc_id", "mix_source", "mix_text_key"]
    total = plan.groupBy(*(F.col(k.removeprefix("mix_")).alias(k) for k in keys)).agg(
        F.sum("copies").alias("mix_copies"), F.count("*").alias("mix_rows")
    )
    own = [F.col("doc_id"), F.col("source"), F.xxhash64("text")]
    numbered = docs.drop("copies").withColumn("mix_row", F.row_number().over(Window.partitionBy(*own).orderBy(F.lit(0))))
    same = reduce(lambda a, b: a & b, (mine.eqNullSafe(F.col(key)) for mine, key in zip(own, keys, strict=True)))
    share = F.floor(F.col("mix_copies") / F.col("mix_rows")).cast("int")
    share += (F.col("mix_row") <= F.pmod("mix_copies", "mix_rows")).cast("int")
    return numbered.join(total.where("mix_copies > 0"), same).withColumn("copies", share).where("copies > 0").drop(
        "mix_row", *keys, "mix_copies", "mix_rows"
    )
