"""Each corpus operator over a folder of Parquet tables: function(spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.llm import (
    chat_format, fill_in_middle, filter_audit, language_model, leaks, mixing, near_duplicates, page_text, quality, secret_scan, toxicity, url_filter,
)

URL_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the CRC of its id; one without an id never does."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark passage that a document holds."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of similar texts and its number of links."""
    return near_duplicates.similar_texts(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that learned from four folds of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = _in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets; those found by pattern also as counts and a digest."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.train_randomness(secret_scan.labelled_strings(docs)))
    by_pattern = F.filter("secret_spans", lambda s: s["kind"] != "random")
    counts = [secret_scan.count_spans(F.col("secret_spans"), kind).alias(f"n_{kind}") for kind in secret_scan.PATTERNS]
    digest = F.sha2(secret_scan.describe_spans(by_pattern), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, secret_scan.describe_spans(F.col("secret_spans")).alias("spans"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it passes the quality rules."""
    docs = _table(spark, folder, "documents")
    kept = quality.passes(F.col("text"), quality.order_rules(docs)).alias("kept")
    judged = docs.select("doc_id", quality.measures(F.col("text")).alias("m"), kept)
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    return judged.select("doc_id", "m.*", failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = page_text.extract_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages"), rules)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a model of six of seven folds."""
    return language_model.score_texts(_table(spark, folder, "documents"), _in_fold(F.col("doc_id"), 7, 2))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source, in each of their 120 orders."""
    judged = filter_audit.judge_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_audit.order_effects(filter_audit.count_survivors(judged))


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document rewritten for filling in its middle, and of the text restored from that."""
    rewritten = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return rewritten.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def chat_digests(conversations: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of conversations, read back from their token ids and loss masks."""
    read = chat_format.read_chats(chat_format.format_chats(conversations, vocabulary_path), vocabulary_path)
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
