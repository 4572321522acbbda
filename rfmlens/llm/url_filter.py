"""Judges URLs by rules, and by how their host is linked where no rule fits.

Everything here is made of Spark's own column functions and joins. Trust starts at hosts whose pages
the rules allow and follows links forward: what a trusted host links to is likely fine. Distrust
starts at hosts whose pages the rules block and follows links backward: who links to a blocked host
is likely no better. Both are personalised PageRank over links between hosts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import materialize, small_side

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""
_ROUNDS_PER_WRITE = 5


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, of a URL; both empty for a null or a text without `://`."""
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Rules that fit each host or a domain above it, longest first: (host, host_rules).

    `rules` has `rule` (host, then path from the first slash) and `verdict`.
    """
    domains = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, size(split(host, '[.]'))), '.'))")
    parts = rules.select(
        F.substring_index("rule", "/", 1).alias("domain"), F.regexp_extract("rule", "(?s)^[^/]*(.*)$", 1).alias("path"), "rule", "verdict"
    )
    fitting = hosts.select("host", F.explode(domains).alias("domain")).join(parts, "domain")
    by_length = F.sort_array(F.collect_set(F.struct(F.length("rule").alias("length"), "rule", "path", "verdict")), asc=False)
    return fitting.groupBy("host").agg(by_length.alias("host_rules"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, rounds: int = 15) -> DataFrame:
    """Personalised PageRank: (host, trust, distrust).

    `edges` has `source`, `target` and `weight`; `seeds` has `host`, `trusted` and `blocked` from 0
    to 1. Trust flows from source to target, distrust from target to source, each split by weight.
    """
    both = edges.select(F.col("source").alias("host"), F.col("target").alias("to"), "weight", F.lit(True).alias("forward")).unionByName(
        edges.select(F.col("target").alias("host"), F.col("source").alias("to"), "weight", F.lit(False).alias("forward"))
    )
    totals = both.groupBy("host", "forward").agg(F.sum("weight").alias("total"))
    both = materialize(both.join(totals, ["host", "forward"]).select("host", "to", "forward", (F.col("weight") / F.col("total")).alias("share")))
    given = materialize(seeds.select("host", ((1 - damping) * F.col("trusted")).alias("trust"), ((1 - damping) * F.col("blocked")).alias("distrust")))
    ranks = given
    for step in range(1, rounds + 1):
        moved = both.join(ranks, "host").groupBy(F.col("to").alias("host")).agg(
            (damping * F.sum(F.when(F.col("forward"), F.col("share") * F.col("trust")).otherwise(0.0))).alias("trust"),
            (damping * F.sum(F.when(F.col("forward"), 0.0).otherwise(F.col("share") * F.col("distrust")))).alias("distrust"),
        )
        ranks = given.unionByName(moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if step % _ROUNDS_PER_WRITE == 0:
            ranks = materialize(ranks)
    return ranks


def judge_urls(pages: DataFrame, rules: DataFrame, damping: float = 0.85, threshold: float = 0.5) -> DataFrame:
    """Judge every page: `page_id`, `host`, `path`, `rule`, `verdict`, `trust`, `distrust`.

    Reads `page_id`, `url` and the links in `html`. The longest rule that fits the host or a domain
    above it, and begins the path, decides. Without one, the host is blocked if its distrust exceeds
    its trust by `threshold` times what a fully blocked host without links gets. Links to the same
    host do not count; a link within one site's domain counts like any other. Pages without a host
    are judged by no rule and allowed.
    """
    host, path = url_parts(F.col("url"))
    links = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), _lower))
    read = materialize(pages.select("page_id", host.alias("host"), path.alias("path"), links.alias("links")))
    fitting = small_side(materialize(host_rules(read.select("host").distinct(), rules)))

    def judged(table: DataFrame) -> DataFrame:
        fits = F.filter("host_rules", lambda rule: F.startswith(F.col("path"), rule["path"]))
        return table.withColumn("by_rule", F.get(fits, F.lit(0)))

    seeds = judged(read.groupBy("host", "path").agg(F.count("*").alias("n")).join(fitting, "host", "left")).groupBy("host").agg(
        (F.sum(F.when(F.col("by_rule.verdict") == "allow", F.col("n")).otherwise(0)) / F.sum("n")).alias("trusted"),
        (F.sum(F.when(F.col("by_rule.verdict") == "block", F.col("n")).otherwise(0)) / F.sum("n")).alias("blocked"),
    )
    edges = read.select(F.col("host").alias("source"), F.explode("links").alias("target")).where("source != target and source != ''")
    edges = edges.groupBy("source", "target").agg(F.count("*").alias("weight"))
    ranks = propagate(edges, seeds, damping)
    known = materialize(read.select("host").distinct().join(fitting, "host", "left").join(ranks, "host", "left"))
    blocked = F.col("distrust") - F.col("trust") > threshold * (1 - damping)
    return judged(read.join(small_side(known), "host", "left")).select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
        F.coalesce("by_rule.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
