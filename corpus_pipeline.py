"""Turns a raw document table into a training mix, one stage after the other.

Each stage works on every document that the stage before it kept. `run` writes the result of each
stage as Parquet to the folder in `spark.checkpoint.dir`, so a lost executor costs at most the stage
at work, and removes what it wrote once the next stage is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm import leaks, mixing, near_duplicates, secret_scan, toxicity
from rfmlens.llm.storage import WrittenTables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the label table finds toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of similar texts."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; every document stays."""
    return secret_scan.redact_secrets(docs, secret_scan.train_randomness(secret_scan.labelled_strings(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources meet their target weights; `copies` says how often each counts."""
    return mixing.take_mix(docs, mixing.plan_mix(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder and return the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    written = WrittenTables(spark)
    for _, stage in STAGES:
        docs = written.replace(stage(spark, docs, sf_dir))
    return docs
