"""Finds secrets in texts by known patterns and by how random a string looks.

Everything here is made of Spark's own column functions. Spans count characters from 0 and end
before their last number. Three patterns find values assigned to secret names, access keys and long
hexadecimal runs. Two character Markov models, of random strings and of ordinary identifiers, judge
every other long string: it is a secret if the first model makes it likelier than the second.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import sample_rows

#: Kinds of span in their order at the same start, with the pattern of each.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_=-]{20,}",
}
_LEAST_VALUE = 6
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_GROUP = 256
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
#: Common words of identifiers and paths.
CODE_WORDS = (
    "abstract access action address api application argument array authentication base body buffer build cache change check class "
    "client close code collection command config connection content context count create data date debug default delete dictionary "
    "directory document element encoding environment error event exception export extension factory field file format frame from "
    "function generate get global group handler header image import index info input instance interface internal item iterator json "
    "key library line link list load local logger manager mapping memory message method mode model module name network node null "
    "number object offset operation option order output package parameter parser password path pattern policy process property "
    "protocol provider proxy query queue read receive record register remove render request resource response result return root "
    "runtime schema script security select serializer server service session set signal size socket source stack start state status "
    "storage stream string style support system table target task template test text thread time token transform tree type unicode "
    "unit update url user usr utility valid value variable version view virtual wait warning widget width window with worker write "
    "xml"
)


def train_randomness(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of characters: random string against identifier.

    `samples` has `string` and `is_random`. Each character depends on the one before it, and every
    pair counts once more than seen. Returns one number per pair of the alphabet, row by row.
    """
    pairs = F.explode(F.expr("transform(sequence(1, length(string) - 1), i -> substr(string, i, 2))"))
    counted = samples.where("length(string) > 1").select("is_random", pairs.alias("pair")).groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
    )
    seen = {r.pair: (r.random, r.ordinary) for r in counted.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect()}
    ratios = []
    for before in _ALPHABET:
        row = [seen.get(before + after, (0, 0)) for after in _ALPHABET]
        totals = [sum(r[side] for r in row) + len(_ALPHABET) for side in (0, 1)]
        ratios += [math.log((r[0] + 1) / totals[0]) - math.log((r[1] + 1) / totals[1]) for r in row]
    return ratios


def _identifiers(number: Column) -> Column:
    """An ordinary string of code, made from common words; the number decides which and in what form."""
    words = F.array(*map(F.lit, CODE_WORDS.split()))

    def word(place: Column) -> Column:
        return F.get(words, F.pmod(F.xxhash64(number, place), F.lit(len(CODE_WORDS.split()))).cast("int"))

    chosen = F.transform(F.sequence(F.lit(1), F.lit(5)), word)
    capitals = F.transform(chosen, F.initcap)
    numbered = F.transform(chosen, lambda x, i: F.when(i % 2 == 1, F.concat(x, F.pmod(F.xxhash64(number), F.lit(400)).cast("string"))).otherwise(x))
    digest = F.sha2(number.cast("string"), 256)
    uuid = F.concat_ws("-", *[F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    forms = (
        F.array_join(capitals, ""), F.concat(F.get(chosen, F.lit(0)), F.array_join(F.slice(capitals, 2, 4), "")), F.array_join(chosen, "_"),
        F.upper(F.array_join(chosen, "_")), F.array_join(chosen, "-"), F.concat(F.lit("/"), F.array_join(chosen, "/")),
        F.repeat(F.substring(F.lit("-_=+/"), F.pmod(F.xxhash64(number), F.lit(5)).cast("int") + 1, F.lit(1)), F.lit(24)), uuid,
        F.concat(F.lit("/"), F.array_join(numbered, "/")), F.array_join(numbered, "_"),
    )
    return F.get(F.array(*forms), F.pmod(number, F.lit(len(forms))).cast("int"))


def labelled_strings(docs: DataFrame, sample_texts: int = 200) -> DataFrame:
    """Training samples: digests in base 64 as random strings, and ordinary strings of two kinds.

    These are the words of the `sample_texts` texts with the lowest hash, without those that have a
    digit and may be secrets themselves, and identifiers, paths, separators and UUIDs made from the
    words of `CODE_WORDS`.
    """
    texts = sample_rows(docs.select("text"), sample_texts, "text").where("text is not null")
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]+"), F.lit(0))).alias("string"))
    words = words.where(~F.col("string").rlike("[0-9]")).withColumn("is_random", F.lit(False))
    numbers = docs.sparkSession.range(6000)
    code = numbers.select(_identifiers(F.col("id")).alias("string"), F.lit(False).alias("is_random"))
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    return words.unionByName(code).unionByName(numbers.select(digest.alias("string"), F.lit(True).alias("is_random")))


def _randomness(string: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{x:.6f}" for x in ratios)), ",").cast("array<double>")

    def step(state: Column, character: Column) -> Column:
        place = F.instr(F.lit(_ALPHABET), character)
        ratio = F.when(state["before"] == 0, 0.0).otherwise(F.element_at(table, (state["before"] - 1) * len(_ALPHABET) + place))
        return F.struct(place.alias("before"), (state["total"] + ratio).alias("total"))

    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(F.split(string, ""), start, step, lambda state: state["total"])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _sums_before(lengths: str) -> Column:
    """Sum of the elements before each one, worked out in groups so that long arrays stay cheap."""
    groups = F.expr(f"transform(sequence(0, greatest(size({lengths}) - 1, 0) div {_GROUP}), g -> slice({lengths}, g * {_GROUP} + 1, {_GROUP}))")
    totals = F.transform(groups, _total)
    bases = F.transform(totals, lambda _, g: _total(F.slice(totals, F.lit(1), g)))
    return F.flatten(F.zip_with(groups, bases, lambda group, base: F.transform(group, lambda _, i: base + _total(F.slice(group, F.lit(1), i)))))


def _as_spans(rows: Column, rank: int, kind: str) -> Column:
    def span(row: Column) -> Column:
        start = row["before"] + row["gap"]
        end = start + F.length(row["hit"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))

    return F.transform(rows, span)


def count_spans(spans: Column, kind: str) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _blank(text: str, pattern: str, least: int = 0) -> Column:
    """The text with spaces in place of every match that is long enough; all others keep their places."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = (lambda hit: F.regexp_extract(hit, pattern, 2)) if least else (lambda hit: hit)
    blanked = F.transform(hits, lambda hit: F.when(F.length(value(hit)) >= least, F.repeat(F.lit(" "), F.length(hit))).otherwise(hit))
    return _between(F.split(text, pattern, -1), blanked)


def _between(gaps: Column, hits: Column) -> Column:
    """Join the pieces of a text with one string between each two of them."""
    return F.concat(F.array_join(F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.concat(gap, hit)), ""), F.element_at(gaps, -1))


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add the array `secret_spans` of (start, rank, end, kind) to every row, in order of start.

    Reads the whole `text`; a null has no spans. Spans of one kind never overlap. A random-looking
    string is only looked for where no pattern found anything. `ratios` comes from `train_randomness`.
    A column `secret_spans` is replaced, all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select(F.struct(*_columns(docs)).alias("row"), text.alias("text"), text.alias("left"), F.array().cast(_SPANS).alias("spans"))
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        source = "left" if kind == "random" else "text"
        found = found.withColumn("hits", F.regexp_extract_all(source, F.lit(pattern), F.lit(0)))
        # The text between the hits tells where each hit begins.
        gaps = F.when(F.size("hits") > 0, F.transform(F.split(source, pattern, -1), F.length)).otherwise(F.array().cast("array<int>"))
        found = found.withColumn("gaps", gaps)
        found = found.withColumn("steps", F.zip_with(F.slice("gaps", 1, F.size("hits")), "hits", lambda gap, hit: gap + F.length(hit)))
        found = found.withColumn("before", F.when(F.size("hits") > 0, _sums_before("steps")).otherwise(F.array().cast("array<int>")))
        rows = F.arrays_zip(F.col("hits").alias("hit"), F.col("before").alias("before"), F.slice("gaps", 1, F.size("hits")).alias("gap"))
        if kind == "assign":
            rows = F.filter(rows, lambda r: F.length(F.regexp_extract(r["hit"], pattern, 2)) >= _LEAST_VALUE)
        if kind == "random":
            rows = F.filter(rows, lambda r: _randomness(r["hit"], ratios) > 0)
        else:
            blank = _blank("left", pattern, _LEAST_VALUE if kind == "assign" else 0)
            found = found.withColumn("left", F.when(F.size("hits") > 0, blank).otherwise(F.col("left")))
        found = found.withColumn("spans", F.concat("spans", _as_spans(rows, rank, kind)))
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c != "secret_spans"]
    return found.select(*kept, F.array_sort("spans").alias("secret_spans"))


def _columns(docs: DataFrame) -> list[Column]:
    return [F.col("`" + c.replace("`", "``") + "`") for c in docs.columns]


def describe_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, ratios: list[float], mark: str = "[secret]") -> DataFrame:
    """Replace every secret in `text` by a mark, and bring `n_chars` up to date where it changed.

    What the patterns find is replaced first. The other long strings are then judged one by one.
    All rows and columns stay; a null text stays null.
    """
    quoted = mark.replace("\\", "\\\\").replace("$", "\\$")
    text = F.col("text")
    for kind, pattern in PATTERNS.items():
        if kind != "random":
            text = F.regexp_replace(text, pattern.replace("=-]+)", f"=-]{{{_LEAST_VALUE},}})"), quoted)
    found = docs.select(F.struct(*_columns(docs)).alias("row"), text.alias("text"))
    found = found.withColumn("hits", F.regexp_extract_all("text", F.lit(PATTERNS["random"]), F.lit(0)))
    judged = F.transform("hits", lambda hit: F.when(_randomness(hit, ratios) > 0, F.lit(mark)).otherwise(hit))
    joined = _between(F.split("text", PATTERNS["random"], -1), judged)
    found = found.withColumn("text", F.when(F.size("hits") > 0, joined).otherwise(F.col("text")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed = F.col("text") != F.col("row.text")
        new["n_chars"] = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("row.n_chars"))
    return found.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
