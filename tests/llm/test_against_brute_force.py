"""Corpus operators against plain Python on made-up rows: page text, secrets, URL trust, quality and mixing."""

from __future__ import annotations

import asyncio
import http.client
import logging.handlers
import os
import random
import re
import socket
import ssl
import string
import unittest
import uuid
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rfmlens.llm import leaks, mixing, near_duplicates, page_text, quality, secret_scan, url_filter
from rfmlens.llm.storage import sample_rows

WORD = re.compile("[^\x20\x09-\x0d]+")


def made_up_page(rng: random.Random) -> tuple[str, list[str]]:
    """A page with nested elements, of which many lack their optional end tag, and its text blocks."""
    blocks: list[str] = []
    number = iter(range(10_000))

    def end(tag: str) -> str:
        return "" if rng.random() < 0.6 else f"</{tag}>"

    def text(kept: bool) -> str:
        words = f"word{next(number)} &amp; <b class='x'>more</b>\n text"
        if kept:
            blocks.append(re.sub(r"<[^>]*>", "", words).replace("&amp;", "&").replace("\n ", " "))
        return words

    def items(depth: int, kept: bool) -> str:
        out = ""
        for _ in range(rng.randint(1, 4)):
            clutter = rng.random() < 0.3
            attributes = rng.choice([" class='nav-item'", ' class="x share"', " role=menu"]) if clutter else rng.choice(["", " id=social", ' id="share-prices"'])
            kind = rng.choice(["p", "li", "dl", "table", "div"]) if depth else "p"
            inside = kept and not clutter
            if kind == "p":
                out += f"<p{attributes}>{text(inside)}" + end("p")
            elif kind == "li":
                out += "<ul>" + "".join(f"<li{attributes}>{text(inside)}" + end("li") for _ in range(2)) + "</ul>"
            elif kind == "dl":
                out += f"<dl><dt{attributes}>{text(inside)}{end('dt')}<dd>{text(kept)}{end('dd')}</dl>"
            elif kind == "table":
                out += f"<table><tr><td{attributes}>{text(inside)}{end('td')}<td>{text(kept)}{end('td')}{end('tr')}<tr><td>{text(kept)}</table>"
            else:
                out += f"<div{attributes if clutter else ''}>{items(depth - 1, inside)}</div>"
        return out

    return f"<html><body><nav>{text(False)}</nav><article><h2 id=comments-on-art>{text(True)}</h2>{items(3, True)}</article><footer>{text(False)}", blocks


def test_pages_with_omitted_end_tags_keep_exactly_their_text():
    rng = random.Random(6)
    for _ in range(400):
        html, expected = made_up_page(rng)
        assert page_text.page_blocks(html)[0] == expected, html


@pytest.mark.parametrize(("html", "expected"), [
    ('<ul><li class="nav-item">Home<li class="nav-item">News</ul><article><p>Story</p></article>', ["Story"]),
    ('<article><p class="notice">Notice<p>Real text</article>', ["Real text"]),
    ('<article><h2 id="social-security">Social security</h2><p>Text</p></article>', ["Social security", "Text"]),
    ('<div id="sidebar-left">x</div><section id="social-security">y</section><div id=comments>z</div>', ["y"]),
])
def test_markup_that_once_cost_text(html, expected):
    assert page_text.page_blocks(html)[0] == expected


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(400):
        kinds = rng.choice([1, 2, 5, 50])
        left, right = ([str(rng.randint(0, kinds)) for _ in range(rng.randint(0, 90))] for _ in range(2))
        lengths = np.zeros((len(left) + 1, len(right) + 1), dtype=int)
        for i, a in enumerate(left):
            for j, b in enumerate(right):
                lengths[i + 1, j + 1] = lengths[i, j] + 1 if a == b else max(lengths[i, j + 1], lengths[i + 1, j])
        found = page_text.common_lines(left, right)
        assert len(found) == lengths[-1, -1]
        rest = iter(right)
        assert all(any(left[i] == line for line in rest) for i in sorted(found))


def ordinary_strings() -> list[str]:
    """Names of some Python modules, their files, and lines and ids that are no secrets."""
    kinds = (unittest.TestCase, asyncio, logging.handlers, http.client, socket, ssl, os, pa, np)
    names = {name for kind in kinds for name in dir(kind) if len(name) >= 20}
    files = [os.path.join(folder, f) for folder, _, fs in os.walk(os.path.dirname(unittest.__file__)) for f in fs if f.endswith(".py")]
    paths = {run for f in files for run in re.findall(r"[A-Za-z0-9+/_=-]{20,}", f)}
    rng = random.Random(2)
    ids = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(60)]
    code = ["AbstractSingletonProxyFactoryBean", "getElementsByTagNameNS", "/usr/local/share/applications"]
    return [*sorted(names), *sorted(paths), *ids, *code, *(c * n for c in "-=_" for n in (24, 60))]


def test_random_strings_are_told_from_ordinary_ones(spark):
    """The random strings are made up and open nothing."""
    rng = random.Random(3)
    secrets = ["".join(rng.choices(string.ascii_letters + string.digits + rng.choice(["", "+/"]), k=rng.randint(24, 44))) for _ in range(400)]
    ordinary = ordinary_strings()
    assert len(ordinary) >= 200
    docs = spark.createDataFrame(list(enumerate([*secrets, *ordinary])), "doc_id long, text string")
    ratios = secret_scan.train_randomness(secret_scan.labelled_strings(docs.where(F.col("doc_id") >= len(secrets))))
    spans = {r.doc_id: r.n for r in secret_scan.find_secrets(docs, ratios).select("doc_id", F.size("secret_spans").alias("n")).collect()}
    found = sum(spans[i] > 0 for i in range(len(secrets)))
    flagged = [text for i, text in enumerate(ordinary, len(secrets)) if spans[i]]
    assert found >= 0.95 * len(secrets)
    assert len(flagged) <= 0.02 * len(ordinary), flagged


def test_redaction_keeps_user_columns_and_the_rest_of_the_text(spark):
    """The passwords are made up."""
    many = " ".join(f"see password=hunter{i:05}, then" for i in range(8000))
    rows = [(1, many, "mine", 5, "a"), (2, None, None, None, "b"), (3, "plain", "x", 99, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secret_hex string, n_chars long, `a.b` string")
    ratios = [0.0] * len(secret_scan._ALPHABET) ** 2
    redacted = secret_scan.redact_secrets(docs, ratios)
    assert redacted.columns == docs.columns
    first, second, third = sorted(redacted.collect())
    assert first["text"] == " ".join(["see [secret], then"] * 8000)
    assert tuple(first)[2:] == ("mine", len(first["text"]), "a")
    assert tuple(second) == rows[1] and tuple(third) == rows[2]


def test_trust_flows_along_links(spark):
    edges = [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2), ("d", "c", 1)]
    seeds = {"a": (1.0, 0.0), "b": (0.0, 0.5), "c": (0.0, 0.0), "d": (0.0, 1.0)}
    found = url_filter.propagate(
        spark.createDataFrame(edges, "source string, target string, weight long"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trusted double, blocked double"),
    )
    hosts = sorted(seeds)
    flow = np.zeros((4, 4))
    for source, target, weight in edges:
        flow[hosts.index(source), hosts.index(target)] = weight
    given = 0.15 * np.array([seeds[h] for h in hosts])
    ranks = given.copy()
    forward, backward = (m / np.maximum(m.sum(axis=1, keepdims=True), 1) for m in (flow, flow.T))
    for _ in range(15):
        ranks = given + 0.85 * np.column_stack([ranks[:, 0] @ forward, ranks[:, 1] @ backward])
    rows = {r.host: (r.trust, r.distrust) for r in found.collect()}
    for host, expected in zip(hosts, ranks, strict=True):
        assert rows[host] == pytest.approx(tuple(expected))


def test_quality_measures_equal_a_plain_count(spark):
    rng = random.Random(8)
    pieces = ["a", "bé", "#$", "x|y", "a b c", "\n", " ", "\t", "\n\n", "😀", "a b c\n"]
    texts = [None, "", *("".join(rng.choices(pieces, k=rng.randint(0, 60))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in docs.select("text", quality.measures(F.col("text")).alias("m")).collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert tuple(row.m) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )


def test_targets_share_the_mix_by_weight(spark):
    rng = random.Random(9)
    docs = [(i, " ".join(["w"] * rng.randint(1, 200)), rng.choices([None, "a", "b", "c", "d"], [1, 9, 1, 30, 2])[0], "kept") for i in range(900)]
    sizes = defaultdict(int)
    for _, text, source, _ in docs:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets, open_ = {}, set(order)
    rest = 1.5 * sum(sizes.values())
    while open_:
        shares = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if shares[s] > 2 * sizes[s]}
        targets |= {s: 2.0 * sizes[s] for s in full} if full else shares
        rest -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    table = spark.createDataFrame(docs, "doc_id long, text string, source string, copies string")
    plan = mixing.plan_mix(table).collect()
    taken = defaultdict(int)
    for row in plan:
        assert row.target == pytest.approx(targets[row.source]) and row.taken <= 2 * row.size
        taken[row.source] += row.taken
    assert all(abs(taken[s] - targets[s]) <= 200 for s in targets)


def test_samples_are_small_before_they_are_sorted(spark):
    rows = spark.range(200_000).repartition(16)
    sample = sample_rows(rows, 100, "id")
    assert sample.count() == 100 and sorted(sample.collect()) == sorted(sample_rows(rows.repartition(3), 100, "id").collect())
    below = re.search(r"xxhash64\(id#\d+L, 42\) < (-?\d+)", sample._jdf.queryExecution().optimizedPlan().toString())
    assert rows.where(F.xxhash64("id") < int(below[1])).count() < 500
    assert sample_rows(rows.limit(7), 100, "id").count() == 7


def test_columns_named_like_inner_ones_do_no_harm(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, 0, 0), (2, text, 0, 0), (3, "other words", 0, 0)], "doc_id long, text string, leaked_key long, other_key long")
    benchmark = spark.createDataFrame([(1, text)], "item_id long, text string")
    assert [r.doc_id for r in leaks.drop_leaks(docs, benchmark).collect()] == [3]
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()) == [1, 3]


def test_pipeline_drops_and_redacts_what_it_should(spark, tmp_path):
    """Made-up documents: insults stand for toxic text, and the key opens nothing."""
    rng = random.Random(10)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("abcdeilnorstu", k=rng.randint(2, 8))) for _ in range(n))

    clean = [prose(120) for _ in range(80)]
    toxic = [prose(60) + " you nasty stupid idiot " * 6 + prose(30) for _ in range(40)]
    question = prose(40)
    texts = [*clean, *toxic, clean[0], clean[1].replace(clean[1].split()[60], "changed", 1), prose(50) + " " + question, prose(80) + " AKIA" + "Q7" * 8]
    docs = spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame([(i, 1, int(80 <= i < 120)) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, question)], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    kept = docs
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        kept = kept.checkpoint()
        ids[name] = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids["toxicity"] & set(range(80, 120)) and ids["toxicity"] >= set(range(80))
    assert ids["toxicity"] - ids["near duplicates"] == {120, 121}
    assert ids["near duplicates"] - ids["benchmark leaks"] == {122}
    assert kept.where("doc_id = 123").first()["text"].endswith(" [secret]")
    mix = corpus_pipeline.run(spark, str(tmp_path))
    assert mix.count() and {r.doc_id for r in mix.select("doc_id").collect()} <= ids["secrets"]


def test_texts_that_share_half_their_words_are_no_candidates(spark):
    rng = random.Random(11)
    shared = [f"shared{i}" for i in range(100)]
    for n in (300, 1200):
        rows = [(i, " ".join([*shared, *(f"own{rng.random()}" for _ in range(100))])) for i in range(n)]
        signed = near_duplicates.sign_texts(spark.createDataFrame(rows, "key long, text string").withColumn("doc_id", F.col("key")), 5, 210)
        groups = near_duplicates.candidate_groups(signed, 0.8, 30, 7)
        pairs = groups.groupBy("root").count().agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0]
        assert (pairs or 0) <= n / 100


def test_nearly_all_pairs_just_above_the_limit_are_found(spark):
    """Made-up pairs of 200 words. One replaced word changes five of 196 n-grams; four leave a similarity of 0.81."""
    rng = random.Random(12)
    rows = []
    for pair in range(600):
        words = [f"w{rng.random()}" for _ in range(200)]
        changed = [f"new{pair}" if i in (30, 80, 130, 180) else w for i, w in enumerate(words)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(changed))]
    found = near_duplicates.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("n_links = 1 and class_id = doc_id - doc_id % 2").count() >= 0.99 * len(rows)


def test_chains_of_similar_signatures_stay_together():
    rng = np.random.default_rng(13)
    chain = [rng.integers(0, 256, 210, dtype=np.uint8)]
    for _ in range(60):
        step = chain[-1].copy()
        step[rng.choice(210, 40, replace=False)] += 1
        chain.append(step)
    others = rng.integers(0, 256, (40, 210), dtype=np.uint8)
    order = rng.permutation(101)
    group = near_duplicates.group_signatures(np.vstack([chain, others])[order], 0.8)
    assert len(set(group[order < 61])) == 1 and len(set(group)) == 41
