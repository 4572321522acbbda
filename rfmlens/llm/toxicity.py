"""Scores texts for toxicity with a classifier that learns from toxic and unlabelled texts.

Only confirmed toxic examples count as labelled. Everything else is unlabelled and may hold toxic
texts too, in the share that the class prior gives. The risk estimator corrects for that share and
never lets the risk of the non-toxic class fall below zero (non-negative PU learning).

Features are the words of a text and the first letters of its words, so inflected forms of a word
count even if training never saw them. A feature counts once per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmlens.llm.storage import sample_rows
from rfmlens.llm.words import hash_words, prefix_hashes, slices

#: Bytes of a word's beginning that make a feature, besides the whole word.
PREFIXES = (4, 5, 6, 8)
_SLOTS = 1 << 20


class ToxicityModel(NamedTuple):
    """Hashes of the features in rising order, their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct feature of each text, or of those in the sorted `wanted`."""
    words = hash_words(column, lower=True)
    slots = None
    if wanted is not None:
        slots = np.zeros(_SLOTS, dtype=bool)
        slots[wanted % np.uint64(_SLOTS)] = True
    rows, hashes = [], []
    for length in (None, *PREFIXES):
        if length is None:
            row, found = words.row, words.hash
        else:
            row, found = prefix_hashes(words, length)
        if slots is not None:  # most words are in no slot of a wanted feature
            near = np.flatnonzero(slots[found % np.uint64(_SLOTS)])
            row, found = row[near], found[near]
            place = np.minimum(np.searchsorted(wanted, found), max(len(wanted) - 1, 0))
            near = np.flatnonzero(wanted[place] == found) if len(wanted) else []
            row, found = row[near], found[near]
        rows.append(row)
        hashes.append(found)
    row, found = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((found, row))
    row, found = row[order], found[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
    return row[new], found[new]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            row, found = text_features(part.column("text"))
            toxic = part.column("is_toxic").to_numpy(zero_copy_only=False)[row]
            other = part.column("is_unlabelled").to_numpy(zero_copy_only=False)[row]
            features, place = np.unique(found, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(features.view(np.int64)), *(pa.array(np.bincount(place, x, len(features)).astype(np.int64)) for x in (toxic, other))],
                ["feature", "n_toxic", "n_unlabelled"],
            )


def fit_nonnegative_pu(
    rows: np.ndarray, columns: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, n_features: int, prior: float,
    steps: int = 400, rate: float = 0.05, decay: float = 1e-5,
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk, by Adam over all examples.

    (rows, columns) are the features that the examples have. `toxic` and `unlabelled` weigh the
    examples within each set. The loss is logistic. When the estimated risk of the non-toxic class
    is below zero, the step goes up that risk instead, which undoes the overfitting.
    """
    toxic, unlabelled = toxic / max(toxic.sum(), 1), unlabelled / max(unlabelled.sum(), 1)
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, theta[columns], len(toxic)) + theta[-1]
        chance = 1 / (1 + np.exp(-np.clip(margin, -50, 50)))
        loss_as_clean = np.logaddexp(0, margin)
        clean_risk = ((unlabelled - prior * toxic) * loss_as_clean).sum()
        slope_clean = (unlabelled - prior * toxic) * chance
        slope = prior * toxic * (chance - 1) + slope_clean if clean_risk >= 0 else -slope_clean
        gradient = np.append(np.bincount(columns, slope[rows], n_features), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(
    docs: DataFrame, labels: DataFrame, most_examples: int = 20_000, most_features: int = 4096, least_texts: int = 5, decay: float = 1e-4
) -> ToxicityModel:
    """Learn a model from documents and labels.

    Reads `doc_id` and `text` of `docs`, and `doc_id` and `toxic` of `labels` (null: no label).
    Toxic examples are the documents with a label 1; the unlabelled ones are drawn from all
    documents without looking at labels. The class prior is the share of labels that are 1. At
    most `most_examples` documents of either kind are used, those with the lowest hash of their
    doc_id. Features must occur in `least_texts` toxic examples; the `most_features` that tell the
    two kinds apart best are kept. Without any toxic example, every text scores 0.
    """
    known = labels.where("toxic is not null and doc_id is not null")
    prior, any_toxic = known.agg(F.avg("toxic"), F.max("toxic")).first()
    if not any_toxic:
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), -np.inf)
    toxic = known.where("toxic = 1").select("doc_id", F.lit(1).alias("is_toxic"), F.lit(0).alias("is_unlabelled")).distinct()
    drawn = docs.where("doc_id is not null").select("doc_id", F.lit(0).alias("is_toxic"), F.lit(1).alias("is_unlabelled"))
    chosen = sample_rows(toxic, most_examples, "doc_id").unionByName(sample_rows(drawn, most_examples, "doc_id"))
    chosen = chosen.groupBy(F.col("doc_id").alias("chosen_id")).agg(F.max("is_toxic").alias("is_toxic"), F.max("is_unlabelled").alias("is_unlabelled"))
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen_id"))
    examples = examples.select("text", "is_toxic", "is_unlabelled")

    counts = examples.mapInArrow(_count_features, "feature long, n_toxic long, n_unlabelled long")
    counts = counts.groupBy("feature").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_unlabelled").alias("n_unlabelled"))
    sizes = examples.agg(F.sum("is_toxic"), F.sum("is_unlabelled")).first()
    in_toxic, in_other = F.col("n_toxic") / (sizes[0] or 1), F.col("n_unlabelled") / (sizes[1] or 1)
    apart = (in_toxic - in_other) / F.sqrt(in_toxic + in_other)
    best = counts.where(F.col("n_toxic") >= least_texts).orderBy(apart.desc(), "feature").limit(most_features).select("feature").toPandas()
    features = np.sort(best["feature"].to_numpy(dtype=np.int64).view(np.uint64))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, found = text_features(part.column("text"), features)
                ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                places = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.searchsorted(features, found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("is_toxic"), part.column("is_unlabelled"), places], ["is_toxic", "is_unlabelled", "places"])

    sample: pd.DataFrame = examples.mapInArrow(pick, "is_toxic int, is_unlabelled int, places array<int>").toPandas()
    sizes_of = sample["places"].map(len).to_numpy(dtype=np.int64)
    columns = np.concatenate([np.zeros(0, dtype=np.int64), *sample["places"]]).astype(np.int64)
    weights, bias = fit_nonnegative_pu(
        np.repeat(np.arange(len(sample)), sizes_of), columns, sample["is_toxic"].to_numpy(float),
        sample["is_unlabelled"].to_numpy(float), len(features), min(max(float(prior), 1e-4), 0.9), decay=decay,
    )
    return ToxicityModel(features, weights, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Chance from 0 to 1 that a text is toxic. A null or empty text scores as one without features."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"])):
            row, found = text_features(part.column("text"), model.features)
            margin = np.bincount(row, model.weights[np.searchsorted(model.features, found)], len(part)) + model.bias
            scores.append(1 / (1 + np.exp(-np.clip(margin, -700, 700))))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Keep the documents that score below the threshold, with their columns."""
    return docs.where(toxicity(F.col("text"), model) < threshold)
