"""Rewrites texts so that a language model learns to fill in a missing middle.

A text is cut at two random places between its units, such as lines. The three pieces are written
in another order, each after a mark of its own, so that the model sees what stands before and after
the gap before it writes the middle.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A line with its line feed, or a last line without one.
LINE = r"[^\n]*\n|[^\n]+"


class Marks(NamedTuple):
    """What stands before the prefix, suffix and middle. No mark may be part of another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def cut(text: Column, first: Column, second: Column, unit: str = LINE) -> Column:
    """Number of units of a text (`n`) and where its prefix and middle end, in characters.

    The prefix has the smaller of first % (n + 1) and second % (n + 1) units, and the middle ends
    after the larger. The units must make up the whole text; anything else is an error.
    """
    repeated = f"({unit})*+"

    @F.arrow_udf("n long, prefix_end long, middle_end long")
    def find(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        units = regex.compile(repeated)
        places = []
        for text, *draws in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
            match = units.fullmatch(text.as_py() or "")
            if match is None:
                raise ValueError(f"a text does not consist of units {unit!r}")
            ends = [0, *match.ends(1)]
            begin, end = sorted(ends[draw % len(ends)] for draw in draws)
            places.append({"n": len(ends) - 1, "prefix_end": begin, "middle_end": end})
        return pa.array(places, pa.struct([(name, pa.int64()) for name in ("n", "prefix_end", "middle_end")]))

    return find(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, percent_suffix_first: int = 50, unit: str = LINE, marks: Marks = Marks()) -> DataFrame:
    """Rewrite `text` of every document: `doc_id`, `n`, `form`, `prefix_chars`, `middle_chars`, `output`.

    `percent` of the texts are rewritten, and of these `percent_suffix_first` in the form `spm` (suffix,
    prefix, middle), the others as `psm`. Texts that are empty or hold a mark stay `plain`, with null
    lengths. All draws come from a hash of the seed and the doc_id, so a rerun gives the same output,
    and rows with the same doc_id the same draws. A null text is empty; a null doc_id is hashed as "".
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    drawn = docs.select("doc_id", text.alias("text"), *[draw.alias(f"draw{i}") for i, draw in enumerate(draws)])
    placed = drawn.withColumn("at", cut(F.col("text"), F.col("draw0"), F.col("draw1"), unit))
    has_mark = F.lit(False)
    for mark in marks:
        has_mark |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | has_mark | (F.col("draw2") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < percent_suffix_first, "spm").otherwise("psm")
    begin, end = F.col("at.prefix_end").cast("int"), F.col("at.middle_end").cast("int")
    prefix = F.concat(F.lit(marks.prefix), F.substring("text", F.lit(1), begin))
    middle = F.concat(F.lit(marks.middle), F.substring("text", begin + 1, end - begin))
    suffix = F.concat(F.lit(marks.suffix), F.substring("text", end + 1, F.length("text") - end))
    cut_up = F.col("form") != "plain"
    return placed.withColumn("form", form).select(
        "doc_id", F.col("at.n").alias("n"), "form",
        F.when(cut_up, F.col("at.prefix_end")).alias("prefix_chars"),
        F.when(cut_up, F.col("at.middle_end") - F.col("at.prefix_end")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"),
    )


def restore(output: Column, form: Column, marks: Marks = Marks()) -> Column:
    """The text that an output was made from."""
    pieces = F.split(output, "|".join(re.escape(mark) for mark in marks), -1)
    first, second, middle = (pieces[i] for i in (1, 2, 3))
    return F.when(form == "psm", F.concat(first, middle, second)).when(form == "spm", F.concat(second, middle, first)).otherwise(output)
