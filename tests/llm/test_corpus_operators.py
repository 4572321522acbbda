"""Corpus operators on small made-up rows: nulls, empty and repeated texts, ties, clashing columns."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rfmlens.llm import language_model, leaks, licenses, mixing, near_duplicates, page_text, quality, secret_scan, toxicity, url_filter
from rfmlens.llm.components import components
from rfmlens.llm.words import hash_windows, hash_words, slices

DOC = "doc_id long, text string, lang string, source string, n_chars long, key string, root string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def invent(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeéstu", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents with copies, near copies and odd rows; two columns clash with inner names."""
    rng = random.Random(5)
    long = [invent(rng, 120) for _ in range(8)]
    near = [t.replace(t.split()[60], "changed", 1) for t in long[:3]]
    rows = [*long, *near, long[0], long[0], None, "", "  \n", "one two", "one two", invent(rng, 6000)]
    docs = [(i, t, "en", "ab"[i % 2] if i % 7 else None, len(t or ""), "k", "r") for i, t in enumerate(rows)]
    return [*docs, (None, long[1], None, None, None, None, None), docs[4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOC).repartition(3)


def test_words_and_windows_match_regular_expressions():
    column = pa.array(["a b  cé\n", None, "", "x", " b\tcé\x0b d e"])
    words = hash_words(column)
    found = [WORD.findall(t or "") for t in column.to_pylist()]
    assert np.bincount(words.row, minlength=5).tolist() == [len(w) for w in found]
    flat = [w for t in found for w in t]
    assert len(set(words.hash.tolist())) == len(set(flat))
    assert words.hash[flat.index("b")] == words.hash[4]
    assert words.row[hash_windows(words, 3)[0]].tolist() == [0, 4, 4]
    assert sum(len(x) for x in slices(pa.RecordBatch.from_arrays([column], ["text"]), 4)) == 5


def test_components_joins_chains(spark):
    order = random.Random(1).sample(range(100), 40)
    chain = [(order[i], h) for i in range(40) for h in (i + 1000, i + 1001)]
    rows = components(spark.createDataFrame([*chain, (100, 900), (101, 900), (200, 901)], "node long, hub long")).collect()
    groups = Counter(r.root for r in rows)
    assert sorted(groups.values()) == [1, 2, 40]


def test_similar_texts_equals_all_pairs(docs, texts):
    def grams(text):
        words = WORD.findall(text or "")
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = {t[1]: grams(t[1]) for t in texts}
    links = {a: sum(b != a and len(x & y) >= 0.8 * len(x | y) > 0 for b, y in sets.items()) for a, x in sets.items()}
    rows = near_duplicates.similar_texts(docs).collect()
    assert len(rows) == len(texts)
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[t[0]].n_links == links[t[1]] for t in texts)
    assert by_id[8].class_id == by_id[11].class_id == by_id[12].class_id == 0
    assert by_id[13].class_id == 13 and by_id[14].class_id == 14 and by_id[17].class_id == 16


def test_one_of_each_class_stays(docs):
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 13, 14, 15, 16, 18]


def test_banding_reaches_recall():
    bands, rows = near_duplicates.choose_banding(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 64


def test_large_class_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 4)
    base = invent(random.Random(2), 200).split()
    rows = [(i, " ".join([*base[:i], f"new{i}", *base[i + 1 :]])) for i in range(0, 150, 10)]
    found = near_duplicates.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.n_links) for r in found} == {(0, 14)}


def test_leaks_tolerate_replaced_words(spark):
    rng = random.Random(3)
    item, short, other = invent(rng, 30), invent(rng, 8), invent(rng, 40)
    changed = item.split()
    changed[7] = changed[15] = changed[22] = "other"
    rows = [
        (1, f"{other} {re.sub('[a-z]', lambda m: m[0].upper(), item)} {other}"), (2, f"{other} {' '.join(changed)}"), (3, " ".join(item.split()[:9]) + " " + other),
        (4, f"x {short}"), (5, other), (6, None), (7, ""), (None, item),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(10, item), (11, short), (12, None), (13, ""), (10, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in leaks.find_leaks(docs, bench).collect()}
    assert set(found) == {(1, 10), (2, 10), (4, 11), (None, 10)}
    assert (found[1, 10].first_word, found[1, 10].end_word, found[2, 10].n_equal) == (40, 70, 27)
    assert {r.doc_id for r in leaks.drop_leaks(docs, bench).collect()} == {3, 5, 6, 7}
    assert leaks.find_leaks(docs, bench.limit(0)).count() == 0


def test_leaks_of_short_items_with_words_replaced_anywhere(spark):
    item = [f"w{i}" for i in range(16)]
    places = [p for n in (1, 2, 3) for p in itertools.combinations(range(16), n)]
    rows = [(i, " ".join(["before", *("other" if k in p else w for k, w in enumerate(item)), "after"])) for i, p in enumerate(places)]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {r.doc_id: r.n_equal for r in found} == {i: 16 - len(p) for i, p in enumerate(places)}


def test_best_overlap_equals_all_stretches():
    rng = np.random.default_rng(4)
    for _ in range(300):
        same = rng.random(rng.integers(0, 40)) < 0.75
        stretches = [same[i:j] for i in range(len(same)) for j in range(i + 1, len(same) + 1)]
        most = max((int(x.sum()) for x in stretches if 5 * int((~x).sum()) <= len(x)), default=0)
        begin, end = leaks.best_overlap(same, 0.2)
        assert same[begin:end].sum() == most and 5 * (~same[begin:end]).sum() <= end - begin


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, " ".join("w" * rng.randint(0, 40)), "abc"[min(i % 9, 2)] if i % 11 else None) for i in range(6000)]
    docs = spark.createDataFrame([*rows, rows[3], (None, None, "a")], "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs)
    assert plan.count() == 6002
    by_source = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 40 for r in by_source)
    assert sum(r.target for r in by_source) == pytest.approx(1.5 * sum(r.size for r in by_source))
    assert plan.where("taken > 2 * size or copies < 0").count() == 0
    again = mixing.plan_mix(docs.repartition(5))
    assert plan.exceptAll(again).count() == 0
    assert mixing.take_mix(docs, plan).agg(F.sum("copies")).first() == plan.agg(F.sum("copies")).first()


def test_flight_keeps_totals():
    rng = random.Random(1)
    sizes = sorted((rng.randint(1, 500) for _ in range(300)), reverse=True)
    moved = mixing.cube_flight(sizes, [0.3] * 300, rng)
    assert sum(0 < x < 1 for x in moved) <= 2
    assert sum(moved) == pytest.approx(90) and np.dot(moved, sizes) == pytest.approx(0.3 * sum(sizes))


def test_toxicity_on_held_out_texts(spark):
    """The insults are made up."""
    rng = random.Random(6)
    rows = [(i, invent(rng, 60) + (f" zorglub{rng.choice('aeiou')} " if i % 5 == 0 else " ") + invent(rng, 20)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 400, (F.col("doc_id") % 5 == 0).cast("int")).alias("toxic"))
    model = toxicity.train(docs.where("doc_id < 400"), labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("s")).collect()}
    right = sum((found[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert right >= 190 and found[600] == found[601] < 0.5
    nothing = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.drop_toxic(docs, nothing).count() == 602


def test_secret_spans_match_regular_expressions(spark):
    """The credentials are made up."""
    key, digest = "AKIA" + "Q7" * 8, hashlib.sha256(b"x").hexdigest()
    texts = [
        f"é token = \"{digest}\" and {key}.", f"{digest}", f"secret=token:abcdef passwd=abc API_KEY: 'abcdef1'", None, "", "plain words only",
        " ".join([f"password=hunter{i:04}" for i in range(700)]), "x7Qp2Lm9Zt4Rk8Wv1Ns6Yb3", "internationalisationally",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.train_randomness(secret_scan.labelled_strings(spark.createDataFrame([("some international internationally actually realisation station plain words here for everybody " * 9,)], "text string")))
    found = secret_scan.find_secrets(docs, ratios).select("doc_id", secret_scan.describe_spans(F.col("secret_spans")).alias("s")).collect()
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for i, spans in found:
        text = texts[i] or ""
        expected = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        expected += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        expected += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        known = [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(expected)]
        assert [s for s in spans.split(",") if s and not s.startswith("random")] == known
    spans = dict(found)
    assert spans[7] == "random:0:23" and spans[8] == ""
    clean = {r.doc_id: r.text for r in secret_scan.redact_secrets(docs, ratios).collect()}
    assert clean[0] == "é [secret]\" and [secret]." and clean[3] is None and clean[5] == texts[5] and clean[6] == " ".join(["[secret]"] * 700)


def test_quality_rules_and_order(docs, texts):
    rules = quality.order_rules(docs)
    assert set(rules) == set(quality.RULES)
    kept = docs.select("doc_id", quality.passes(F.col("text"), rules).alias("kept"), quality.measures(F.col("text")).alias("m")).collect()
    assert all(r.kept == (r.m.n_words >= 50) for r in kept)
    repeated = pa.array(["a b c d a b c", "a\n\na\n b\n b\na", None, "### x"])
    assert quality.count_repeated_words(repeated).tolist() == [6, 0, 0, 0]
    assert quality.count_repeated_lines(repeated)[1].tolist() == [0, 3, 0, 0]


def test_page_differencing_deletes_the_template(spark):
    def page(body):
        return f"<html><body><div>Our site</div><p>{body}</p><p>Second&nbsp;of {body} &amp; more</p><div>Read on</div></body></html>"

    rows = [(i, f"http://h.org/a/{i}?x={9 - i}", page(f"story {i}")) for i in range(5)]
    article = "<nav>Menu</nav><article><h1>T</h1><p>Our<br>site<script>'</p>'</script></article><div class='comments'>no</div>"
    rows += [(5, "http://h.org/a/6", article), (6, None, None), (7, "http://other.org/", page("alone")), (8, "http://h.org/b", "")]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(5)] == [f"story {i}\n\nSecond of story {i} & more" for i in range(5)]
    assert found[5] == "T\n\nOur site" and found[6] == found[8] == "" and found[7].startswith("Our site")


def test_short_pages_lose_a_long_template(spark):
    def page(*lines):
        return "".join(f"<div>{x}</div>" for x in ("Site", "News", "Shop", *lines, "Help", "Terms", "Contact"))

    story = [f"line {i}" for i in range(40)]
    bodies = {"short.org": [["one"], ["two"], ["two"], ["three"]], "copy.org": [story, [*story[:-1], "edited"], ["other"]], "pair.org": [story, [*story[:-1], "edited"]]}
    rows = [(f"{host} {i}", f"http://{host}/{i}", page(*lines)) for host, pages in bodies.items() for i, lines in enumerate(pages)]
    found = {r.page_id: r.text.split("\n\n") for r in page_text.extract_text(spark.createDataFrame(rows, "page_id string, url string, html string")).collect()}
    assert all(found[f"{host} {i}"] == lines for host in ("short.org", "copy.org") for i, lines in enumerate(bodies[host]))
    assert found["pair.org 0"][3:-3] == story


def test_common_lines_is_longest():
    assert len(page_text.common_lines("abcbdab", "bdcaba")) == 4
    assert page_text.common_lines([], ["a"]) == set()


def test_url_rules_and_links(spark):
    link = "<a href='https://{}/x'>"
    rows = [
        (1, "http://WWW.Good.com/en/a?q", link.format("friend.org")), (2, "http://friend.org/", ""), (3, "http://bad.net", link.format("good.com")),
        (4, "http://bad.net/spam/1", ""), (5, "http://fan.org/", link.format("bad.net")), (6, None, None), (7, "no url", ""), (8, "http://x.com#/en/", ""),
    ]
    rules = spark.createDataFrame([("com/", "allow"), ("good.com/en/", "block"), ("bad.net/spam/", "block"), ("www.good.com/en/", "allow")], "rule string, verdict string")
    found = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [found[i].rule for i in range(1, 9)] == ["www.good.com/en/", None, None, "bad.net/spam/", None, None, None, None]
    assert found[2].trust > 0 and found[5].distrust > 0 and found[6].host == found[7].path == ""


def test_licenses_come_from_the_nearest_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c.py", "code"), ("a/b/d.py", "Licensed under the Apache License, Version 2.0.\n" + "code\n" * 50),
        ("a/e/LICENSE", "Licensed under CC BY-NC 4.0."), ("a/e/f/g", "text"), ("z/h", "text"), (None, "Released under the MIT License."), ("a/i", None),
    ]
    found = {r.path: (r.license, r.licensed_by) for r in licenses.find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found["a/b/c.py"] == ("MIT", "a") and found["a/b/d.py"] == ("Apache-2.0", "a/b/d.py") and found["a/e/f/g"] == ("CC-BY-NC-4.0", "a/e")
    assert found["z/h"] == (None, None) and found[None] == ("MIT", None) and found["a/i"] == ("MIT", "a")


def test_only_license_files_cover_their_folder(spark):
    names = ["LICENSE", "COPYING.LESSER", "LICENSE-APACHE-2.0", "mit-license.txt", "notes.txt", "license.py", "17"]
    rows = [row for i, name in enumerate(names) for row in ((f"{i}/{name}", "Hello.\nReleased under the MIT License."), (f"{i}/other", "text"))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "path string, text string")).where("path like '%/other'").collect()
    assert {r.path[0] for r in found if r.license} == set("0123")


def test_full_license_texts_and_reserved_rights(spark):
    full = dict(licenses.license_texts())
    rows = [row for name, text in full.items() for row in ((f"{name}/LICENSE", f"Copyright 2020 Someone\n{text}"), (f"{name}/a/b", "text"))]
    rows += [
        ("unnamed/legal", full["MIT"]), ("unnamed/b", "text"), ("affero/COPYING", full["GPL-3.0-only"].replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)), ("affero/b", None),
        ("MIT/mine", "Copyright 2020 Someone. All rights reserved.\ntext"), ("MIT/theirs", "All rights reserved.\nUse is governed by the license in the file LICENSE."),
        ("MIT/apache", "All rights reserved.\nLicensed under the Apache License, Version 2.0."),
    ]
    found = {r.path: r.license for r in licenses.find_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {name: found[f"{name}/a/b"] for name in full} == {name: name for name in full}
    assert (found["unnamed/b"], found["affero/b"]) == ("MIT", "AGPL-3.0-only")
    assert (found["MIT/mine"], found["MIT/theirs"], found["MIT/apache"]) == (licenses.RESERVED, "MIT", "Apache-2.0")


def test_language_model_equals_plain_counting(docs, texts, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_KEYS", 100)  # many hash ranges, some of them empty
    held_out = F.coalesce(F.col("doc_id") % 5 == 2, F.lit(False))
    found = language_model.score_texts(docs, held_out).collect()
    tokens = [(i, i is not None and i % 5 == 2, [*WORD.findall((t or "").lower()), None]) for i, t, *_ in texts]
    pairs = [list(zip([None, *words], words, strict=False)) for _, _, words in tokens]
    counts = Counter(w for _, out, words in tokens if not out for w in words)
    pair_counts = Counter(p for (_, out, _), found_pairs in zip(tokens, pairs, strict=True) if not out for p in found_pairs)
    total = sum(counts.values())
    by_chance = 1 / (len(counts) + 1)

    def chances(before, word, both, n):
        by_word = word / n
        return both / before if before else by_word, by_word

    cells = defaultdict(Counter)  # counts without the text at hand, by how often the word before is left
    for (_, out, words), in_text in zip(tokens, pairs, strict=True):
        own, own_pairs = Counter(words), Counter(in_text)
        for before, word in [] if out else in_text:
            left = counts[before] - own[before]
            both = pair_counts[before, word] - own_pairs[before, word]
            rounded = [2 ** (round(2 * math.log2(x)) / 2) if x else 0 for x in chances(left, counts[word] - own[word], both, total - len(words))]
            cells[int(math.log2(left + 1))][tuple(rounded)] += 1
    weights = {}
    for bucket, cell in cells.items():
        mixed = [1 / 3] * 3
        for _ in range(100):
            gained = [0.0] * 3
            for estimates, n in cell.items():
                parts = [w * x for w, x in zip(mixed, [*estimates, by_chance], strict=True)]
                gained = [g + n * x / sum(parts) for g, x in zip(gained, parts, strict=True)]
            mixed = [g / sum(cell.values()) for g in gained]
        weights[bucket] = mixed

    def score(in_text):
        result = 0
        for before, word in in_text:
            mixed = weights.get(int(math.log2(counts[before] + 1)), [0, 0.9, 0.1])
            estimates = [*chances(counts[before], counts[word], pair_counts[before, word], total), by_chance]
            result += math.log10(sum(w * x for w, x in zip(mixed, estimates, strict=True)))
        return result

    expected = {i: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words) for i, _, words in tokens}
    mixed_scores = {i: score(in_text) for (i, _, _), in_text in zip(tokens, pairs, strict=True)}
    assert len(found) == len(texts) and all(r.base_score == pytest.approx(expected[r.doc_id]) for r in found)
    assert all(r.train_tokens == total for r in found)
    assert all(r.score == pytest.approx(mixed_scores[r.doc_id], rel=1e-3) for r in found)


def test_chunks_send_no_more_packets_than_keys():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["a b a b c", "b c d"], "held_out": [False, True]})
    chunk = next(language_model._encode(iter([batch]))).to_pylist()
    sent = language_model._ask(100_000)(iter([pa.RecordBatch.from_pylist([{**chunk[0], "chunk": 0}])]))
    assert sum(len(packets) for packets in sent) <= 5 + 9  # different words and pairs, ends included


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, page_id long, url string, html string, path string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        near_duplicates.similar_texts(docs), near_duplicates.keep_one_of_each(docs), leaks.find_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
        mixing.plan_mix(docs), page_text.extract_text(docs), licenses.find_licenses(docs), language_model.score_texts(docs, F.lit(False)),
        url_filter.judge_urls(docs, spark.createDataFrame([("com/", "allow")], "rule string, verdict string")),
        toxicity.drop_toxic(docs, toxicity.train(docs, labels)), docs.where(quality.passes(F.col("text"), quality.order_rules(docs))),
        secret_scan.find_secrets(docs, secret_scan.train_randomness(secret_scan.labelled_strings(docs))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
