"""Finds passages of benchmark items in training documents, despite replaced words.

Spaced seeds are masks over a run of words: only the words at the marked positions are hashed, so
a replaced word at an unmarked position does not change the hash. Wherever a document and an item
agree on a seed, the item is laid over the document at that place and compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import materialize, small_side
from rfmlens.llm.words import Words, hash_words, mix, slices

#: Marked positions of each seed. Together they hit any eleven words with two replaced ones.
SEEDS = ((0, 1, 2, 3, 4), (0, 1, 3, 5, 6), (0, 2, 3, 6, 7), (0, 1, 4, 7, 8))

#: Words of benchmark text that are held on every executor at once; a larger benchmark is
#: compared in several passes over the documents.
PASS_WORDS = 2_000_000


def seed_hashes(words: Words, seed: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every place in the rows where the seed fits."""
    n = len(words.hash) - seed[-1]
    if n <= 0:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    hashes = np.full(n, seed[-1], dtype=np.uint64)
    for place in seed:
        hashes = hashes * np.uint64(0xD1342543DE82EF95) + words.hash[place : n + place]
    first = np.flatnonzero(words.row[:n] == words.row[seed[-1] :])
    return first, mix(hashes[first])


class _Items:
    """Benchmark items of one pass: their words, and their seeds in order of hash."""

    def __init__(self, items: pd.DataFrame) -> None:
        self.ids = items["item_id"].tolist()
        self.words = hash_words(pa.array(items["text"], type=pa.string()), lower=True)
        self.begins = np.searchsorted(self.words.row, np.arange(len(items) + 1))
        self.seeds = []
        for seed in SEEDS:
            first, hashes = seed_hashes(self.words, seed)
            order = np.argsort(hashes, kind="stable")
            self.seeds.append((hashes[order], first[order]))

    def overlaps(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(row, item, word of the slice where the item's first word would lie), each once."""
        found = []
        for seed, (hashes, first) in zip(SEEDS, self.seeds, strict=True):
            at, wanted = seed_hashes(words, seed)
            low = np.searchsorted(hashes, wanted, side="left")
            hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == wanted) if len(hashes) else []
            n = np.searchsorted(hashes, wanted[hit], side="right") - low[hit]
            place = first[np.repeat(low[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            item = self.words.row[place]
            start = np.repeat(at[hit], n)
            found.append(np.stack([words.row[start], item, start - (place - self.begins[item])], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def best_overlap(same: np.ndarray, replaced: float) -> tuple[int, int]:
    """The stretch with the most equal words whose share of other words is at most `replaced`.

    With `replaced` as a fraction a/b, every equal word earns a and every other word costs b - a, so
    a stretch is within the share if its sum is not negative. For each end, the earliest begin that
    allows this has the most equal words. Returns begin and end, without other words at either side.
    """
    share = Fraction(replaced).limit_denominator(1_000_000)
    earned = np.where(same, share.numerator, share.numerator - share.denominator)
    sums = np.concatenate([[0], np.cumsum(earned)])
    begins = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    equal = np.concatenate([[0], np.cumsum(same)])
    end = int(np.argmax(equal - equal[begins]))
    places = begins[end] + np.flatnonzero(same[begins[end] : end])
    return (int(places[0]), int(places[-1]) + 1) if len(places) else (0, 0)


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, replaced: float = 0.2) -> DataFrame:
    """List the benchmark passages that documents hold.

    Reads `doc_id` and `text` of `docs`, and `item_id` and `text` of `benchmark`; words are runs
    without white space, with A to Z folded. Returns one row per document row and item that share
    an aligned stretch of at least `least_words` equal words, of whose words at most the share
    `replaced` differs: `doc_id`, `item_id`, `text_key` (a hash of the document's text),
    `n_equal`, `first_word` and `end_word` (of the longest such stretch, counted from 0). An item
    of fewer than `least_words` words must match in full, and one of fewer than five is never
    reported. Null and empty texts match nothing.
    """
    items = materialize(benchmark.select("item_id", "text").where("text is not null").distinct())
    item_kind, doc_kind = (t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (docs, "doc_id")))
    sized = F.sum(F.size(F.split("text", r"\s+"))).alias("n")
    passes = 1 + (items.agg(sized).first()["n"] or 0) // PASS_WORDS
    schema = f"doc_id {doc_kind}, item_id {item_kind}, text_key long, n_equal int, first_word int, end_word int"

    def search(part: int) -> DataFrame:
        held = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toPandas()
        sent = items.sparkSession.sparkContext.broadcast(held)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = _Items(sent.value)
            for batch in batches:
                for cut in slices(batch):
                    yield pa.RecordBatch.from_pylist(list(_verified(cut, known, least_words, replaced)), schema=arrow)

        arrow = pa.schema([
            ("doc_id", _arrow(doc_kind)), ("item_id", _arrow(item_kind)), ("text_key", pa.int64()),
            ("n_equal", pa.int32()), ("first_word", pa.int32()), ("end_word", pa.int32()),
        ])
        found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(scan, schema)
        return found if passes == 1 else materialize(found)

    return reduce(DataFrame.unionByName, [search(part) for part in range(passes)])


def _arrow(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]


def _verified(cut: pa.RecordBatch, known: _Items, least_words: int, replaced: float) -> Iterator[dict]:
    words = hash_words(cut.column("text"), lower=True)
    begins = np.searchsorted(words.row, np.arange(len(cut) + 1))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for row, item, start in known.overlaps(words).tolist():
        begin, end = known.begins[item], known.begins[item + 1]
        low, high = max(start, begins[row]), min(start + end - begin, begins[row + 1])
        same = words.hash[low:high] == known.words.hash[begin + low - start : begin + high - start]
        first, last = best_overlap(same, replaced)
        equal = int(same[first:last].sum())
        if equal >= min(least_words, end - begin) and equal > best.get((row, item), (0,))[0]:
            best[row, item] = equal, int(low + first - begins[row]), int(low + last - begins[row])
    for (row, item), (equal, first, last) in best.items():
        yield {
            "doc_id": cut.column("doc_id")[row].as_py(), "item_id": known.ids[item],
            "text_key": cut.column("text_key")[row].as_py(), "n_equal": equal, "first_word": first, "end_word": last,
        }


def drop_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents that hold a benchmark passage. Takes the options of `find_leaks`."""
    leaked = materialize(find_leaks(docs, benchmark, **options).select(
        F.col("doc_id").alias("leaked_id"), F.col("text_key").alias("leaked_key")
    ).distinct())
    same = (F.xxhash64(docs["text"]) == leaked["leaked_key"]) & docs["doc_id"].eqNullSafe(leaked["leaked_id"])
    return docs.join(small_side(leaked), same, "left_anti")
