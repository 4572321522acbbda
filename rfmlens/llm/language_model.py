"""Scores texts by a word bigram model with deleted interpolation.

The chance of a word mixes three estimates: how often it follows the word before it, how often it
occurs at all, and an equal chance for every word. How much each estimate counts depends on how
often the word before was seen. Those weights are learned by expectation-maximisation on counts
from which the text at hand has been deleted, so that no text vouches for itself.

A corpus has nearly as many different word pairs as words. The counts are therefore never sent to
every task. Texts are cut into chunks, every chunk asks for the pairs that it holds, and tasks that
each own a range of hashes add the counts up and answer. Keys and counts travel packed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import materialize
from rfmlens.llm.words import hash_words, mix, slices

#: Bytes of text in a chunk, and different words or pairs that one counting task adds up.
CHUNK_BYTES = 12 << 20
SHARD_KEYS = 2_000_000

_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0xD1342543DE82EF95)
#: Pairs are told apart by 56 bits, which saves a byte each time one is sent. Among ten billion pairs
#: about one in seven million then shares its count with another.
_PAIR_BITS = np.uint64(2**64 - 2**8)
#: Chances are told apart by half powers of two when the weights are learned.
_GRADES = 2
_NONE = 999


def pack(values: np.ndarray) -> bytes:
    """Compress numbers byte by byte: first the lowest byte of all, then the next."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = pa.decompress(data[8:], decompressed_size=n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(size, n).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    """Compress numbers that mostly rise by their distances."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, np.uint64), dtype=np.uint64)


class _Chunk(NamedTuple):
    """Tokens of some texts: text, word and word before (places in `vocabulary`), and pair key."""

    row: np.ndarray
    word: np.ndarray
    before: np.ndarray
    vocabulary: np.ndarray
    pair: np.ndarray
    trains: np.ndarray

    @classmethod
    def read(cls, chunk: dict) -> _Chunk:
        lengths = np.array(chunk["n_tokens"], dtype=np.int64)
        word, vocabulary = unpack(chunk["tokens"], np.uint32), unpack_sorted(chunk["vocabulary"])
        before = np.roll(word, 1)
        before[np.cumsum(lengths) - lengths] = np.flatnonzero(vocabulary == _END)[0]
        pair = mix(vocabulary[before] * _STEP + vocabulary[word]) & _PAIR_BITS
        row = np.repeat(np.arange(len(lengths)), lengths)
        return cls(row, word, before, vocabulary, pair, ~np.array(chunk["held_out"], dtype=bool)[row])


def _tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, and the number of each text's."""
    words = hash_words(part.column("text"), lower=True)
    tokens = np.full(len(words.hash) + len(part), _END, dtype=np.uint64)
    tokens[np.arange(len(words.hash)) + words.row] = words.hash
    return tokens, np.bincount(words.row, minlength=len(part)) + 1


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn texts into chunks. Every text ends in a token of its own."""
    for batch in batches:
        for part in slices(batch, CHUNK_BYTES):
            tokens, lengths = (np.concatenate(x) for x in zip(*map(_tokens, slices(part)), strict=True))
            vocabulary, place, seen = np.unique(tokens, return_inverse=True, return_counts=True)
            # Frequent words get small numbers. Equally frequent ones stay in order of hash.
            order = np.argsort(-seen, kind="stable")
            number = np.empty(len(order), dtype=np.uint32)
            number[order] = np.arange(len(order), dtype=np.uint32)
            yield pa.RecordBatch.from_pylist([{
                "doc_id": part.column("doc_id").to_pylist(), "held_out": part.column("held_out").to_pylist(),
                "n_tokens": lengths.tolist(), "tokens": pack(number[place]), "vocabulary": pack_sorted(vocabulary[order]),
                "n_keys": 2 * len(tokens),
            }], schema=pa.schema([
                ("doc_id", pa.list_(part.schema.field("doc_id").type)), ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int64())),
                ("tokens", pa.binary()), ("vocabulary", pa.binary()), ("n_keys", pa.int64()),
            ]))


def _ask(shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the words and pairs of each chunk, with their counts in training texts, by hash range.

    Ranges without a key get nothing, so a chunk never sends more packets than it has different keys.
    """
    borders = np.array([i * 2**64 // shards for i in range(1, shards)], dtype=np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                record = batch.slice(row, 1).to_pylist()[0]
                chunk = _Chunk.read(record)
                for kind, tokens in enumerate((chunk.vocabulary[chunk.word], chunk.pair)):
                    keys, place = np.unique(tokens, return_inverse=True)
                    counts = np.bincount(place, chunk.trains, len(keys)).astype(np.uint32)
                    ends = [0, *np.searchsorted(keys, borders), len(keys)]
                    yield pa.RecordBatch.from_pylist([
                        {"shard": kind * shards + i, "chunk": record["chunk"], "keys": pack_sorted(keys[a:b]), "counts": pack(counts[a:b])}
                        for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False)) if a < b
                    ], schema=pa.schema([("shard", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Add up the counts of one hash range over all chunks, and answer each chunk in its order."""
    keys = [unpack_sorted(x.as_py()) for x in asked["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, np.concatenate([unpack(x.as_py(), np.uint32) for x in asked["counts"]]), len(distinct)).astype(np.uint64)
    parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({
        "shard": asked["shard"], "chunk": asked["chunk"], "totals": pa.array([pack(x) for x in parts], type=pa.binary()),
        "n_seen": pa.array([int((totals > 0).sum())] * len(keys), type=pa.int64()),
    })


def _token_counts(chunk: _Chunk, answers: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token: of its word, of the word before, of both together."""
    totals = np.concatenate([unpack(x.as_py(), np.uint64) for x in answers.sort_by("shard")["totals"]]).astype(np.float64)
    of_word = np.empty(len(chunk.vocabulary))
    of_word[np.argsort(chunk.vocabulary)] = totals[: len(chunk.vocabulary)]
    place = np.unique(chunk.pair, return_inverse=True)[1]
    return of_word[chunk.word], of_word[chunk.before], totals[len(chunk.vocabulary) :][place]


def _count_in_text(row: np.ndarray, keys: np.ndarray) -> np.ndarray:
    _, place, counts = np.unique(mix(keys + row.astype(np.uint64) * _STEP), return_inverse=True, return_counts=True)
    return counts[place]


def _estimates(word: np.ndarray, before: np.ndarray, pair: np.ndarray, tokens: np.ndarray | float) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each token by pairs and by words. After an unseen word, only words tell."""
    by_word = word / np.maximum(tokens, 1)
    return np.where(before > 0, pair / np.maximum(before, 1), by_word), by_word


def _bucket(before: np.ndarray) -> np.ndarray:
    return np.floor(np.log2(before + 1)).astype(np.int64)


def learn_weights(grid: pd.DataFrame, by_chance: float, steps: int = 100) -> np.ndarray:
    """Weights of pairs, words and equal chance for each bucket of context frequency.

    `grid` has `bucket`, `by_pair`, `by_word` (grades of chance) and `n` tokens. Expectation-
    maximisation raises the chance of these tokens until it settles. A bucket without tokens
    leaves pairs out.
    """
    weights = np.tile([0.0, 0.9, 0.1], (64, 1))
    for bucket, rows in grid.groupby("bucket"):
        grades = rows[["by_pair", "by_word"]].to_numpy()
        chances = np.column_stack([np.where(grades == _NONE, 0.0, 2.0 ** (-np.minimum(grades, 200) / _GRADES)), np.full(len(rows), by_chance)])
        n, mixed = rows["n"].to_numpy(float), np.full(3, 1 / 3)
        for _ in range(steps):
            share = chances * mixed
            mixed = (n[:, None] * share / share.sum(axis=1, keepdims=True)).sum(axis=0) / n.sum()
        weights[int(bucket)] = np.maximum(mixed, 1e-6) / np.maximum(mixed, 1e-6).sum()
    return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text under a model of the texts that are not held out.

    Reads `doc_id` and `text`; words are runs without white space, with A to Z folded, and every text
    ends in one more token. Returns one row per document row: `doc_id`, `held_out`, `n_tokens`,
    `n_known` (tokens that training has), `train_tokens`, `base_score` (words alone, each counted
    once more than seen) and `score` (the mixed model). A null or empty text has just its end.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    chunks = texts.mapInArrow(
        _encode, f"doc_id array<{kind}>, held_out array<boolean>, n_tokens array<bigint>, tokens binary, vocabulary binary, n_keys long"
    )
    chunks = materialize(chunks.withColumn("chunk", F.monotonically_increasing_id()))
    trained = F.aggregate(F.arrays_zip("held_out", "n_tokens"), F.lit(0).cast("long"), lambda n, x: n + F.when(x["held_out"], 0).otherwise(x["n_tokens"]))
    n_keys, train_tokens = (x or 0 for x in chunks.agg(F.sum("n_keys"), F.sum(trained)).first())
    shards = 1 + n_keys // 2 // SHARD_KEYS
    asked = chunks.mapInArrow(_ask(shards), "shard int, chunk long, keys binary, counts binary")
    answers = materialize(asked.groupBy("shard").applyInArrow(_answer, "shard int, chunk long, totals binary, n_seen long"))
    seen = answers.where(F.col("shard") < shards).groupBy("shard").agg(F.max("n_seen").alias("n")).agg(F.sum("n")).first()[0] or 0
    by_chance = 1 / (seen + 1)
    together = chunks.groupBy("chunk").cogroup(answers.select("shard", "chunk", "totals").groupBy("chunk"))

    def grade(left: pa.Table, right: pa.Table) -> pa.Table:
        chunk = _Chunk.read(left.to_pylist()[0])
        word, before, pair = _token_counts(chunk, right)
        word -= _count_in_text(chunk.row, chunk.vocabulary[chunk.word])
        before -= _count_in_text(chunk.row, chunk.vocabulary[chunk.before])
        pair -= _count_in_text(chunk.row, chunk.pair)
        rest = train_tokens - np.bincount(chunk.row)[chunk.row]
        use = chunk.trains
        chances = _estimates(word[use], before[use], pair[use], rest[use])
        with np.errstate(divide="ignore"):
            grades = [np.where(x > 0, np.round(-_GRADES * np.log2(x)), _NONE).astype(np.int64) for x in chances]
        cells, n = np.unique(np.column_stack([_bucket(before[use]), *grades]), axis=0, return_counts=True)
        return pa.table({"bucket": cells[:, 0], "by_pair": cells[:, 1], "by_word": cells[:, 2], "n": n})

    grid = together.applyInArrow(grade, "bucket long, by_pair long, by_word long, n long")
    weights = learn_weights(grid.groupBy("bucket", "by_pair", "by_word").agg(F.sum("n").alias("n")).toPandas(), by_chance)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        record = left.to_pylist()[0]
        chunk = _Chunk.read(record)
        word, before, pair = _token_counts(chunk, right)
        by_pair, by_word = _estimates(word, before, pair, train_tokens)
        weight = weights[_bucket(before)]
        mixed = np.log10(weight[:, 0] * by_pair + weight[:, 1] * by_word + weight[:, 2] * by_chance)
        base = np.log10((word + 1) / (train_tokens + seen + 1))
        n = len(record["n_tokens"])
        return pa.table({
            "doc_id": left["doc_id"].combine_chunks().flatten(), "held_out": pa.array(record["held_out"], type=pa.bool_()),
            "n_tokens": pa.array(record["n_tokens"], type=pa.int64()), "n_known": np.bincount(chunk.row, word > 0, n).astype(np.int64),
            "train_tokens": np.full(n, train_tokens), "base_score": np.bincount(chunk.row, base, n), "score": np.bincount(chunk.row, mixed, n),
        })

    return together.applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
