"""Quality rules for texts, run as a cascade that stops at the first rule a text fails.

The order of the rules never changes which texts pass, only the time it takes. A sample of texts
tells how long each rule takes and how many texts it rejects; the rules that reject most per second
come first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import sample_rows
from rfmlens.llm.words import SPACES, hash_words, mix, range_hashes, slices, text_bytes

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), np.arange(65, 91))
_LETTERS = _CAPITALS | np.isin(np.arange(256), np.arange(97, 123))
#: First bytes of a character that is not white space.
_VISIBLE = ~SPACES & ((np.arange(256) & 0xC0) != 0x80)


def count_bytes(column: pa.Array, kind: np.ndarray) -> np.ndarray:
    """How many bytes of a kind (a table of 256 flags) each text has."""
    data, offsets = text_bytes(column)
    return np.diff(np.concatenate([[0], np.cumsum(kind[data])])[offsets])


def count_words(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    inside = ~SPACES[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    starts[first] = inside[first]
    return np.diff(np.concatenate([[0], np.cumsum(starts)])[offsets])


def count_repeated_words(column: pa.Array, width: int = 3) -> np.ndarray:
    """Words that lie in a run of `width` words which the text has at least twice."""
    words = hash_words(column)
    n = len(words.hash) - width + 1
    if n <= 0:
        return np.zeros(len(column), dtype=np.int64)
    runs = words.row[:n].astype(np.uint64)
    for k in range(width):
        runs = mix(runs + words.hash[k : n + k])
    first = np.flatnonzero(words.row[:n] == words.row[width - 1 :])
    runs = runs[first]
    order = np.argsort(runs)
    same = runs[order][1:] == runs[order][:-1]
    twice = first[order[np.append(same, False) | np.insert(same, 0, False)]] if len(first) else first
    covered = np.zeros(len(words.hash), dtype=bool)
    for k in range(width):
        covered[twice + k] = True
    return np.bincount(words.row, covered, len(column)).astype(np.int64)


def count_repeated_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word, and how many of them equal an earlier line of the text."""
    words = hash_words(column)
    breaks = np.flatnonzero(words.data == 10)
    ends = np.sort(np.concatenate([breaks, words.offsets[1:]]))
    starts = np.sort(np.concatenate([breaks + 1, words.offsets[:-1]]))
    visible = np.concatenate([[0], np.cumsum(~SPACES[words.data])])
    full = visible[ends] > visible[starts]
    starts, ends = starts[full], ends[full]
    row = np.searchsorted(words.offsets, starts, side="right") - 1
    lines = np.unique(np.stack([row.astype(np.uint64), range_hashes(words.sums, starts, ends)], axis=1), axis=0)
    n = np.bincount(row, minlength=len(column))
    return n, n - np.bincount(lines[:, 0].astype(np.int64), minlength=len(column))


def few_words(texts: pa.Array) -> np.ndarray:
    """Fewer than 50 words."""
    return count_words(texts) < 50


def repeated_words(texts: pa.Array) -> np.ndarray:
    """More than half of the words lie in runs of three words that occur again."""
    return 100 * count_repeated_words(texts) > 50 * count_words(texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """More than three in ten lines equal an earlier line."""
    lines, repeated = count_repeated_lines(texts)
    return 10 * repeated > 3 * lines


def many_symbols(texts: pa.Array) -> np.ndarray:
    """More than one markup symbol for every four words."""
    return 4 * count_bytes(texts, _SYMBOLS) > count_words(texts)


def many_capitals(texts: pa.Array) -> np.ndarray:
    """More than half of the letters A to Z are capitals."""
    return 2 * count_bytes(texts, _CAPITALS) > count_bytes(texts, _LETTERS)


def odd_word_length(texts: pa.Array) -> np.ndarray:
    """Fewer than 2 or more than 15 characters in an average word."""
    words, characters = count_words(texts), count_bytes(texts, _VISIBLE)
    return (characters < 2 * words) | (characters > 15 * words)


Rule = Callable[[pa.Array], np.ndarray]
RULES: tuple[Rule, ...] = (few_words, repeated_words, repeated_lines, many_symbols, many_capitals, odd_word_length)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_texts: int = 1000) -> list[Rule]:
    """Sort rules by the texts that they reject per second, measured on a sample.

    The sample holds the `sample_texts` texts with the lowest hash. Without texts the order stays.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, rule in enumerate(rules):
                began = time.perf_counter()
                rejected = int(rule(batch.column("text")).sum())
                yield pa.RecordBatch.from_pylist([{"place": place, "rejected": rejected, "seconds": time.perf_counter() - began}])

    sample = sample_rows(docs.select("text"), sample_texts, "text").where("text is not null")
    measured = sample.mapInArrow(measure, "place long, rejected long, seconds double").groupBy("place")
    rate = {r.place: r.rate for r in measured.agg((F.sum("rejected") / F.sum("seconds")).alias("rate")).collect()}
    return [rules[place] for place in sorted(range(len(rules)), key=lambda p: -rate.get(p, 0.0))]


def passes(text: Column, rules: Sequence[Rule]) -> Column:
    """Whether a text passes all rules. Each rule sees only the texts that passed those before.

    A null text is judged as an empty one, which has too few words.
    """

    @F.arrow_udf("boolean")
    def judge(texts: pa.Array) -> pa.Array:
        kept = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            left, rest = np.arange(len(part)), part.column("text")
            for rule in rules:
                passed = np.flatnonzero(~rule(rest))
                left, rest = left[passed], rest.take(pa.array(passed))
            kept.append(np.isin(np.arange(len(part)), left))
        return pa.array(np.concatenate(kept) if kept else np.zeros(0, dtype=bool))

    return judge(text)


def measures(text: Column) -> Column:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text; a null has none."""
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    @F.arrow_udf(", ".join(f"{name} long" for name in names))
    def count(texts: pa.Array) -> pa.Array:
        parts = [
            (count_words(x), count_bytes(x, _VISIBLE), count_bytes(x, _SYMBOLS), count_repeated_lines(x)[1], count_repeated_words(x))
            for x in (p.column("text") for p in slices(pa.RecordBatch.from_arrays([texts], ["text"])))
        ]
        columns = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * len(names)
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], list(names))

    return count(text)
