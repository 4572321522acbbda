"""Shows how filters interact: what each removes, alone and after the others, in every order.

A set of up to five filters has 32 subsets, so one 32-bit word can say which subsets a document
survives. Counting every bit over all words gives the documents that each subset keeps, and from
these 32 numbers follows the effect of every filter at every place of every order. The counts are
taken per part of the corpus, and again for the documents labelled good and toxic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rfmlens.llm.quality import count_bytes, count_words
from rfmlens.llm.storage import materialize
from rfmlens.llm.words import hash_words, slices

#: The text filters, in the order of their bits.
FILTERS = "ABCDE"
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders work on all 32 bits at once: three words of a weight become their sum, of the
    same weight, and their carry, of twice the weight. At most two words per weight are left to count.
    """
    counts = np.zeros(32, dtype=np.int64)
    weight = 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        bits = (words[:, None] >> np.arange(32, dtype=np.uint32)) & np.uint32(1)
        counts += weight * bits.sum(axis=0, dtype=np.int64)
        words = np.concatenate(carries)
        weight *= 2
    return counts


def survival_word(failures: Sequence[Column]) -> Column:
    """A 32-bit word whose bit s is set if a document fails no filter of subset s.

    Filter i belongs to the subsets whose number has bit i. A failure clears these subsets' bits.
    """
    def without(i: int) -> int:
        return sum(1 << s for s in range(32) if not s >> i & 1)

    words = [F.when(fails, F.lit(without(i))).otherwise(F.lit(-1)) for i, fails in enumerate(failures)]
    return reduce(Column.bitwiseAND, words)


def count_survivors(docs: DataFrame) -> DataFrame:
    """Documents that each subset of filters keeps: `part`, `survivors`.

    Reads `part`, `word` (see `survival_word`), `good` and `toxic`. `survivors` maps the number of a
    subset to the `docs` it keeps, and the `good` and `toxic` ones among them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (part, good, toxic), group in batch.groupby(["part", "good", "toxic"]):
                docs = positional_popcount(group["word"].to_numpy(dtype=np.int32).view(np.uint32))
                yield pd.DataFrame({"part": part, "subset": np.arange(32), "docs": docs, "good": docs * good, "toxic": docs * toxic})

    counted = docs.select("part", "good", "toxic", "word").mapInPandas(count, "part string, subset int, docs long, good long, toxic long")
    summed = counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("docs", "good", "toxic")])
    return summed.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("subset", F.struct("docs", "good", "toxic")))).alias("survivors"))


def order_effects(survivors: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each filter does at each step of each order of the filters, per part.

    Returns `part`, `filter_order`, `step` (from 1), and numbers of documents: `kept` after the step,
    `removed` by it, `redundant` (fail the filter but were removed before), `unique_fails` (fail this
    filter only), `good_lost` and `toxic_lost` (removed here, by label), and `shapley` (removed by
    the filter, summed over all orders).
    """
    everything = 2 ** len(filters) - 1

    def subset(names: Column) -> Column:
        return reduce(Column.__add__, [F.when(F.contains(names, F.lit(x)), 1 << i).otherwise(0) for i, x in enumerate(filters)])

    orders = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = survivors.select("part", "survivors", F.explode(orders).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    steps = steps.withColumn("before", subset(F.substring("filter_order", F.lit(1), F.col("step") - 1))).withColumn(
        "after", subset(F.substring("filter_order", F.lit(1), F.col("step")))
    )
    own = F.col("after") - F.col("before")

    def left(applied: Column, kind: str = "docs") -> Column:
        return F.col("survivors")[applied][kind]

    removed = left(F.col("before")) - left(F.col("after"))
    effects = steps.select(
        "part", "filter_order", "step",
        left(F.col("after")).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(own) - removed).alias("redundant"),
        (left(F.lit(everything) - own) - left(F.lit(everything))).alias("unique_fails"),
        *[(left(F.col("before"), kind) - left(F.col("after"), kind)).alias(f"{kind}_lost") for kind in ("good", "toxic")],
        own.alias("own"),
    )
    return effects.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def _word_counts(text: Column) -> Column:
    """Words, distinct words and capitals A to Z of a text."""
    names = ("n_words", "n_distinct", "n_capitals")

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def count(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            column = part.column("text")
            words = hash_words(column)
            order = np.lexsort((words.hash, words.row))
            row, hashes = words.row[order], words.hash[order]
            new = np.ones(len(row), dtype=bool)
            new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
            found.append((count_words(column), np.bincount(row[new], minlength=len(column)), count_bytes(column, _CAPITALS)))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * len(names)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(names))

    return count(text)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Survival word of every document under five text filters, with its `part` and labels.

    A document fails A with under 200 words, B if fewer than half of its words are distinct, C if over
    2% of its characters are capitals A to Z, D with any of #$%&*|, and E if a smaller doc_id has the
    same text. A null text is empty, a null source is the part "". A document without a doc_id never
    fails E; rows that repeat the smallest doc_id of a text all pass it. Of a doc_id's labels one 1 is enough.

    Only a digest of each text is shuffled. The first document of each text is found by a minimum and
    joined by text and doc_id together, so that no group of copies comes into one task.
    """
    text = F.coalesce("text", F.lit(""))
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text")).select(
        "doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").alias("n_chars"),
        F.col("text").rlike(r"[#$%&*|]").alias("D"), _word_counts(F.col("text")).alias("n"),
    )
    judged = materialize(measured.select(
        "doc_id", "part", "digest",
        (F.col("n.n_words") < 200).alias("A"),
        (100 * F.col("n.n_distinct") < 50 * F.col("n.n_words")).alias("B"),
        (100 * F.col("n.n_capitals") > 2 * F.col("n_chars")).alias("C"),
        "D",
    ))
    firsts = judged.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    flags = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("int")).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    repeats = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    known = judged.join(firsts, ["digest", "doc_id"], "left").join(flags, "doc_id", "left")
    return known.select(
        "doc_id", "part", survival_word([*map(F.col, "ABCD"), repeats]).alias("word"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")],
    )
