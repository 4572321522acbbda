"""Similarity join of texts on the Jaccard similarity of their word n-grams.

MinHash signatures are cut into bands, and texts that agree in a band land in the same bucket. Texts
that share half of their words also meet there by chance. Whole signatures tell them apart, so they
tie no buckets together. What is left forms candidate groups, and every pair of texts in a group is
compared on the full n-gram sets, in blocks of bounded size.

Exact copies are folded into one text before anything is compared, and no step writes a row per
pair, so the work on a group of copies grows with its number of different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.components import components
from rfmlens.llm.storage import materialize, small_side
from rfmlens.llm.words import hash_windows, hash_words, mix, slices

#: Texts, and n-grams, that one side of a comparison block holds on average.
BLOCK_TEXTS = 256
BLOCK_GRAMS = 2_000_000
#: Hash functions of a signature at most, and texts of a bucket that one task compares by signature.
#: Larger buckets are taken whole as candidates, which costs time but no links.
MOST_HASHES = 256
BUCKET_TEXTS = 4096


def choose_banding(similarity: float, recall: float, most_hashes: int = 64) -> tuple[int, int]:
    """Bands and rows per band that find a pair of this similarity with at least this chance.

    More rows per band give fewer chance hits, so the largest count of rows within `most_hashes`
    hash functions is taken, with the fewest bands that reach the recall.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError(f"no banding within {most_hashes} hash functions reaches recall {recall}")
    return best


def text_key(text: Column) -> Column:
    """One key for all exact copies of a text; null where the text has no word."""
    return F.when(text.rlike(r"[^\x20\x09-\x0D]"), F.xxhash64(text))


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every n-gram. A text of fewer words has one: all of its words."""
    words = hash_words(column)
    first, grams = hash_windows(words, width)
    counts = np.bincount(words.row, minlength=len(column))
    short = np.flatnonzero((counts > 0) & (counts < width))
    rows = words.row[first]
    if len(short):
        begins = np.searchsorted(words.row, short)
        whole = [np.bitwise_xor.reduce(mix(words.hash[b : b + counts[r]] + np.arange(counts[r], dtype=np.uint64)))
                 for b, r in zip(begins, short, strict=True)]
        rows, grams = np.concatenate([rows, short]), np.concatenate([grams, np.array(whole, dtype=np.uint64)])
        order = np.argsort(rows, kind="stable")
        rows, grams = rows[order], grams[order]
    return rows, grams


def sign_texts(texts: DataFrame, width: int, hashes: int) -> DataFrame:
    """MinHash signature of every text with words, a byte per hash function: (key, doc_id, signature)."""
    seeds = np.random.default_rng(20_240_229).integers(1, 2**63, size=hashes, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, grams = shingles(part.column("text"), width)
                begins = np.flatnonzero(np.diff(row, prepend=-1))
                signatures = np.empty((len(begins), hashes), dtype=np.uint8)
                for i, seed in enumerate(seeds if len(begins) else []):
                    signatures[:, i] = np.minimum.reduceat(grams * seed, begins).astype(np.uint8)
                found = pa.array(row[begins], type=pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(found), part.column("doc_id").take(found), pa.array([x.tobytes() for x in signatures], type=pa.binary())],
                    ["key", "doc_id", "signature"],
                )

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("key", "doc_id", "text").mapInArrow(sign, f"key long, doc_id {kind}, signature binary")


def group_signatures(signatures: np.ndarray, similarity: float) -> np.ndarray:
    """Number the rows of a bucket so that texts of at least this similarity get the same number.

    A text is compared with all others unless it is close to one that was. Jaccard distances keep the
    triangle inequality, so all that is similar to a spared text lies near the text that spared it.
    Both bounds leave room for the error of the estimates.
    """
    close = 1 - (1 - similarity) / 2
    near = 1 - (1 - similarity) * 3 / 2 - 3 / math.sqrt(signatures.shape[1])
    spared, group = np.zeros(len(signatures), dtype=bool), np.arange(len(signatures))
    for text in range(len(signatures)):
        if not spared[text]:
            alike = np.count_nonzero(signatures == signatures[text], axis=1) / signatures.shape[1]
            spared |= alike >= close
            joined = np.unique(group[alike >= near])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    return group


def candidate_groups(signed: DataFrame, similarity: float, bands: int, rows: int) -> DataFrame:
    """Texts that may be similar, as (node, root): similar texts have the same root.

    `signed` has one row per `key` with its `signature`. Texts without a candidate are left out.
    """
    band = F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda i: F.xxhash64(i, F.substr("signature", i * rows + 1, F.lit(rows))))
    buckets = signed.select(F.col("key").alias("node"), F.explode(band).alias("hub"))
    crowded = buckets.groupBy("hub").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("texts")).where("n > 1")
    different = crowded.groupBy("n", "texts").agg(F.min("hub").alias("hub"))  # copies meet in many buckets of the same texts
    members = materialize(buckets.join(different.select("hub", "n"), "hub"))

    def link(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("node")
        signatures = np.frombuffer(b"".join(bucket["signature"].to_pylist()), dtype=np.uint8).reshape(len(bucket), -1)
        group = group_signatures(signatures, similarity)
        node = bucket["node"].to_numpy()
        shared = np.bincount(group)[group] > 1
        return pa.table({"node": node[shared], "hub": node[group][shared]})

    signatures = signed.select(F.col("key").alias("node"), "signature")
    linked = members.where(F.col("n") <= BUCKET_TEXTS).join(signatures, "node").select("node", "hub", "signature")
    linked = linked.groupBy("hub").applyInArrow(link, "node long, hub long")
    return components(materialize(linked.unionByName(members.where(F.col("n") > BUCKET_TEXTS).select("node", "hub"))))


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """The distinct n-grams of every text, as packed 64-bit hashes: (key, grams, n_grams)."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, grams = shingles(part.column("text"), width)
                begins = np.flatnonzero(np.diff(row, prepend=-1))
                sets = [np.unique(x) for x in np.split(grams, begins[1:])] if len(begins) else []
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("key").take(pa.array(row[begins], type=pa.int64())),
                        pa.array([x.tobytes() for x in sets], type=pa.binary()),
                        pa.array([len(x) for x in sets], type=pa.int64()),
                    ],
                    ["key", "grams", "n_grams"],
                )

    return texts.select("key", "text").mapInArrow(collect, "key long, grams binary, n_grams long")


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of n-gram sets reach the Jaccard similarity, as a square matrix."""
    sizes = np.array([len(x) for x in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], np.unique(column[order], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    step = 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        begin, end = np.searchsorted(column, [low, low + step])
        slab = np.zeros((len(sets), step), dtype=np.float32)
        slab[row[begin:end], column[begin:end] - low] = 1
        common += slab @ slab.T
    joined = sizes[:, None] + sizes[None, :] - common
    similar = common >= similarity * joined - 1e-6 * joined
    np.fill_diagonal(similar, False)
    return similar


def _compare_block(similarity: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("key").sort_values("key", ignore_index=True)
        similar = similar_pairs([np.frombuffer(x, dtype=np.uint64) for x in block["grams"]], similarity)
        left, right = block["low"].iat[0], block["high"].iat[0]
        if left != right:  # pairs within a side are compared in that side's own block
            side = block["side"].to_numpy()
            similar &= side[:, None] != side[None, :]
        hub = np.arange(len(block))
        while True:
            lowest = np.where(similar, hub[None, :], len(block)).min(axis=1, initial=len(block))
            lower = np.minimum(hub, lowest)
            lower = lower[lower]
            if (lower == hub).all():
                break
            hub = lower
        keys = block["key"].to_numpy()
        linked = pd.DataFrame({"node": keys, "links": similar.sum(axis=1), "hub": keys[hub]})
        return linked[similar.any(axis=1)]

    return compare


def similar_texts(
    docs: DataFrame, similarity: float = 0.8, width: int = 5, recall: float = 0.999
) -> DataFrame:
    """Join documents whose word n-grams have at least this Jaccard similarity.

    Reads `doc_id` and `text`. Returns one row per document: `doc_id`, `text_key` (equal for exact
    copies), `class_id` (the lowest doc_id among all documents linked to it, directly or through
    others), `n_links` (different texts that are similar to its text) and `n_copies` (documents
    with exactly its text). A pair at the threshold is found with chance `recall`, closer pairs
    with a higher one. A text of fewer than `width` words only matches texts of the same words. A
    document without a word (null, empty, blank) is alone in its class and has the key null.
    """
    bands, rows = choose_banding(similarity, recall, MOST_HASHES)
    texts = docs.select(text_key(F.col("text")).alias("key"), "doc_id", "text")
    signed = materialize(sign_texts(texts.where("key is not null"), width, bands * rows))
    copies = materialize(
        signed.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"), F.first("signature").alias("signature"))
    )
    groups = candidate_groups(copies, similarity, bands, rows)

    chosen = groups.join(copies.select(F.col("key").alias("node"), "doc_id"), "node")
    chosen = materialize(chosen.select(F.col("node").alias("key"), F.col("doc_id").alias("first_id"), "root"))
    wanted = small_side(chosen.select(F.col("key").alias("first_key"), "first_id"))
    first = (F.col("key") == F.col("first_key")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    sets = shingle_sets(texts.join(wanted, first, "left_semi"), width)
    sets = materialize(sets.join(chosen.select("key", "root"), "key"))
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_grams") / BLOCK_GRAMS)).cast("int")
    sizes = small_side(materialize(sets.groupBy("root").agg(parts.alias("parts"))))
    side = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (
        sets.join(sizes, "root").withColumn("side", side).withColumn("other", other)
        .select("key", "grams", "root", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"))
    )
    linked = materialize(
        blocks.groupBy("root", "low", "high").applyInPandas(_compare_block(similarity), "node long, links long, hub long")
    )
    links = linked.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = components(linked.select("node", "hub")).join(links, "node")

    known = copies.select(F.col("key").alias("node"), "doc_id", "n_copies").join(classes, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    lowest = known.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    known = materialize(known.join(lowest, "root").select(
        F.col("node").alias("text_key"), F.col("root").alias("class_key"), "class_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies",
    ))
    joined = signed.select("doc_id", F.col("key").alias("text_key")).join(known, "text_key")
    alone = texts.where("key is null").select(
        "doc_id", F.lit(None).cast("long").alias("text_key"), F.lit(None).cast("long").alias("class_key"),
        F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(1).cast("long").alias("n_copies"),
    )
    return joined.select(alone.columns).unionByName(alone)


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """Keep one document of every class of similar texts, and every document without a word.

    The document with the lowest doc_id stays. Rows that repeat its doc_id and text count as one
    document. Takes the options of `similar_texts` and returns the columns of `docs`.
    """
    joined = similar_texts(docs, **options).where("class_key is not null")
    rows = joined.groupBy("class_key", "doc_id", "text_key").agg(F.count("*").alias("n"))
    first = rows.groupBy("class_key").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key")).alias("first"))
    rows = rows.join(first, "class_key")
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    others = materialize(rows.where(~is_first | (F.col("n") > 1)).select(
        F.col("doc_id").alias("other_id"), F.col("text_key").alias("other_key"), is_first.alias("repeated")
    ))
    same = (text_key(docs["text"]) == others["other_key"]) & docs["doc_id"].eqNullSafe(others["other_id"])
    kept = docs.join(small_side(others), same, "left_anti")
    repeated = docs.join(small_side(others.where("repeated")), same, "left_semi")
    return kept.unionByName(repeated.dropDuplicates(["doc_id", "text"]))
