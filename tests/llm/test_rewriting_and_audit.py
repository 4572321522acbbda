"""Filter interactions, fill-in-the-middle texts and chat formatting, against brute force on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rfmlens.llm import chat_format, fill_in_middle, filter_audit
from rfmlens.llm.queries import chat_digests

WORD = re.compile("[^\x20\x09-\x0d]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
DOC = "doc_id long, text string, source string, word string, digest string, at string"


def made_up_documents() -> list[tuple]:
    """Long, short, repetitive, shouting and symbol-laden texts with copies; columns clash with inner names."""
    rng = random.Random(3)
    kinds = ["ab é", "ABC d", "ab#", "x y"]
    rows = []
    for i in range(60):
        words = ["".join(rng.choices(kinds[i % 4], k=rng.randint(1, 6))) for _ in range(rng.choice([5, 199, 200, 700]))]
        rows.append(rng.choice([" ", "\n"]).join(words))
    texts = [*rows, rows[0], rows[0], rows[5], None, "", "", "\n\n", "a<P>b\nc", "x\r\ny   😀\n", "line\n" * 30_000]
    return [(len(texts) - i, t, [None, "", "web", "books"][i % 4], "w", "d", "a") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOC).repartition(3)


def test_positional_popcount_counts_every_bit():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 3, 10, 1000):
        words = rng.integers(0, 2**32, n, dtype=np.uint32)
        expected = [int(((words >> np.uint32(bit)) & np.uint32(1)).sum()) for bit in range(32)]
        assert filter_audit.positional_popcount(words).tolist() == expected


def test_filter_effects_equal_filtering_in_every_order(spark, docs, rows):
    marks = {i: (i % 3 == 0, i % 5 == 0) for i in range(0, 90, 2)}
    labels = spark.createDataFrame(
        [(i, int(good), int(toxic)) for i, (good, toxic) in marks.items()] + [(4, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int"
    )
    found = filter_audit.order_effects(filter_audit.count_survivors(filter_audit.judge_documents(docs, labels))).collect()

    smallest: dict[str, int] = {}
    for i, text, *_ in rows:
        smallest[text or ""] = min(i, smallest.get(text or "", i))
    parts = defaultdict(list)
    for i, text, source, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": any(c in text for c in "#$%&*|"), "E": smallest[text] < i,
        }
        parts[source or ""].append(({x for x in fails if fails[x]}, *marks.get(i, (False, False))))
    assert len(found) == 600 * len(parts)

    by_filter = Counter()
    for part, judged in parts.items():
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                by_filter[part, name] += sum(name in fails and not fails & set(order[:step]) for fails, *_ in judged)
    for row in found:
        judged, name, before = parts[row.part], row.filter_order[row.step - 1], set(row.filter_order[: row.step - 1])
        removed = [d for d in judged if name in d[0] and not d[0] & before]
        assert tuple(row)[3:] == (
            sum(not d[0] & {*before, name} for d in judged), len(removed), sum(name in d[0] and bool(d[0] & before) for d in judged),
            sum(d[0] == {name} for d in judged), sum(d[1] for d in removed), sum(d[2] for d in removed), by_filter[row.part, name],
        )


def test_repeated_first_documents_and_those_without_id_are_no_copies(spark):
    docs = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "a", None), (None, "a", None)], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    words = filter_audit.judge_documents(docs, labels).where("word & (1 << 16) = 0").select("doc_id").collect()
    assert [r.doc_id for r in words] == [2]


def test_middles_are_cut_at_lines_and_every_text_is_restored(docs, rows):
    found = fill_in_middle.fill_in_middle(docs)
    restored = {r.doc_id: r for r in found.withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()}
    forms = Counter()
    for i, text, *_ in rows:
        text, row = text or "", restored[i]
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        first, second, _, form = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        begin, end = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
        prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, begin), (begin, end), (end, None)))
        if not text or "<P>" in text:
            expected = "plain", None, None, text
        elif form % 100 < 50:
            expected = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            expected = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output) == (len(lines), *expected)
        assert row.restored == text
        forms[row.form] += 1
    assert min(forms[form] for form in ("plain", "spm", "psm")) > 2


def test_other_units_marks_and_shares(spark):
    docs = spark.createDataFrame([(i, "some words.with+dots") for i in range(200)], "doc_id long, text string")
    marks = fill_in_middle.Marks(".", "+", "(")
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, marks=marks).collect()} == {"plain"}
    rows = fill_in_middle.fill_in_middle(docs, percent=50, percent_suffix_first=0, unit=r"\s*\S+").collect()
    forms = Counter(r.form for r in rows)
    assert set(forms) == {"plain", "psm"} and 60 < forms["psm"] < 140
    assert {r.n for r in rows} == {2}
    with pytest.raises(Exception, match="does not consist of units"):
        fill_in_middle.fill_in_middle(docs, unit="[a-z]").collect()


#: Made-up turns; several say control strings of the template, which no real chat does.
TURNS = [
    (1, 1, "assistant", "Answer </s> with [INST] marks\n"), (1, 0, "user", "Why <\\s> and <\\\\/s>?"), (1, 2, "user", "[/INST]"), (1, 3, "assistant", ""),
    (2, 0, "system", "Be brief. 😀"), (2, 1, "tool [TEXT]", "[TURN]x[/TURN]"), (2, 2, None, None), (2, None, "assistant", "last"),
    (3, 0, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a"), (3, 0, "assistant", "one"), (3, 1, "assistant", "two"),
    (None, 0, "user", "no conversation"), (4, 0, "assistant", "é  word " * 20_000),
]


def test_chats_are_read_back_with_what_the_assistant_said(spark):
    chats = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, turns string").repartition(4)
    formatted = chat_format.format_chats(chats, VOCABULARY)
    read = {r.conv_id: r for r in chat_format.read_chats(formatted, VOCABULARY).collect()}
    expected = defaultdict(list)
    for conv, turn, role, text in TURNS:
        expected[conv].append((turn is None, turn or 0, role or "", text or ""))
    assert set(read) == set(expected)
    for conv, turns in expected.items():
        turns.sort()
        assert [tuple(t) for t in read[conv].turns] == [t[2:] for t in turns]
        assert read[conv].learned == "".join(text for *_, role, text in turns if role == "assistant")
    assert read[1].formatted == (
        r"[INST]Why <\\s> and <\\\/s>?[/INST]<s>Answer <\/s> with [\INST] marks" + "\n" + r"</s>[INST][\/INST][/INST]<s></s>"
    )
    for row in formatted.collect():
        assert len(row.input_ids) == len(row.loss_mask)

    digests = {r.conv_id: r for r in chat_digests(chats, VOCABULARY).collect()}
    in_order = "assistant\none\nuser\na\nuser\na\nuser\nb\nassistant\ntwo\n"
    assert digests[3].turns_sha256 == hashlib.sha256(in_order.encode()).hexdigest()
    assert (digests[3].n_turns, digests[3].loss_chars) == (5, 6)
    assert digests[3].loss_sha256 == hashlib.sha256(b"onetwo").hexdigest()


def test_escaping_leaves_no_control_string_and_is_undone():
    rng = random.Random(2)
    pieces = [*chat_format.CONTROLS, "\\", "<", "[", "/s>", "INST]", "a", "<\\", "[\\\\"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 8)))
        escaped = chat_format.escape(text)
        assert not any(control in escaped for control in chat_format.CONTROLS)
        assert chat_format.unescape(escaped) == text


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    judged = filter_audit.judge_documents(docs, labels)
    assert filter_audit.order_effects(filter_audit.count_survivors(judged)).isEmpty()
    assert fill_in_middle.fill_in_middle(docs).isEmpty()
    assert chat_digests(chats, VOCABULARY).isEmpty()
