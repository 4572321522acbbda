"""The refresh jobs: raw exports to order facts and side tables, then scored persons."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens.operators.cleaning import clean_customers, delivered_orders
from rfmlens.operators.cohorts import PURCHASE_MONTH, with_purchase_month
from rfmlens.operators.facts import assemble_order_facts
from rfmlens.operators.quality import quarantine_bad_rows
from rfmlens.operators.scoring import rfm_metrics, score_customers
from rfmlens.operators.totals import item_totals, payment_totals
from rfmlens.plans.storage import join_path, path_exists, write_all_counted, write_parquet, write_parquet_counted
from rfmlens.sources.tables import RawTables, require_all

STAGES = ("customers_clean", "payments_agg", "items_agg", "order_facts", "rfm")
MARK_SCHEMA = "stage string, row_count bigint"
UNFINISHED = "unfinished"


@dataclass
class RefreshResult:
    """Where a refresh wrote its tables and how many rows each holds."""

    folder: str
    paths: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)


class MissingFactTableError(FileNotFoundError):
    """Scoring was asked to run on a fact table that does not exist."""


def build_order_facts(spark: SparkSession, raw: RawTables, out_dir: str, partition_by_month: bool = False) -> RefreshResult:
    """Write customers_clean, payments_agg, items_agg and order_facts under ``out_dir``.

    The three side tables are written first, as concurrent jobs, and the fact join reads them
    back, so each is computed once and the join starts from compact files. Row counts are observed during the writes.
    With ``partition_by_month`` the fact table is written partitioned by ``purchase_month``
    (null for rows without a valid purchase time), so date-filtered reads prune partitions.
    """
    require_all(raw)
    result = RefreshResult(out_dir)
    side = {
        "customers_clean": clean_customers(raw.customers),
        "payments_agg": payment_totals(raw.payments),
        "items_agg": item_totals(raw.lines),
    }
    result.paths.update({name: join_path(out_dir, name) for name in side})
    result.row_counts.update(write_all_counted({name: (df, result.paths[name]) for name, df in side.items()}))
    stored = {name: spark.read.parquet(path) for name, path in result.paths.items()}
    facts = assemble_order_facts(
        delivered_orders(raw.orders),
        stored["customers_clean"],
        stored["payments_agg"],
        stored["items_agg"],
    )
    result.paths["order_facts"] = join_path(out_dir, "order_facts")
    if partition_by_month:
        result.row_counts["order_facts"] = write_parquet_counted(
            with_purchase_month(facts), result.paths["order_facts"], partition_by=[PURCHASE_MONTH]
        )
    else:
        result.row_counts["order_facts"] = write_parquet_counted(facts, result.paths["order_facts"])
    return result


def score_order_facts(spark: SparkSession, facts_path: str, out_dir: str, exact: bool = True) -> RefreshResult:
    """Score the persons of a stored fact table and write the scored table ``rfm``.

    Fails when the fact table is missing. Per-person metrics are written once to an
    intermediate table; the snapshot, quartiles and scoring then read that compact table
    instead of re-running the aggregate.
    """
    if not path_exists(spark, facts_path):
        raise MissingFactTableError(f"order fact table not found: {facts_path}")
    facts = spark.read.parquet(facts_path).drop(PURCHASE_MONTH)
    result = RefreshResult(out_dir)
    metrics_path = join_path(out_dir, "rfm_metrics")
    write_parquet(rfm_metrics(facts), metrics_path)
    scored = score_customers(spark.read.parquet(metrics_path), exact=exact)
    result.paths["rfm"] = join_path(out_dir, "rfm")
    result.row_counts["rfm"] = write_parquet_counted(scored, result.paths["rfm"])
    return result


def full_refresh(
    spark: SparkSession,
    raw: RawTables,
    out_dir: str,
    save: bool = True,
    score: bool = True,
    partition_by_month: bool = False,
    quarantine: bool = False,
) -> RefreshResult:
    """Build facts and side tables from ``raw`` and score them, all inside ``out_dir``.

    With ``quarantine`` it first writes the table ``quarantine``, which lists the raw rows that
    cleaning repairs or drops.

    Scoring always reads the fact table this same run wrote. With ``save`` off the facts go
    to a work sub-folder that is not reported. The mark ``_REFRESH_OK`` lists the row counts
    of a finished run. It says "unfinished" from before the first write until the last one, so
    a run that fails in a folder with older results is never reported as a success.
    """
    require_all(raw)
    _write_mark(spark, out_dir, {UNFINISHED: 0})
    facts_dir = out_dir if save else join_path(out_dir, "_work")
    result = RefreshResult(out_dir)
    if quarantine:
        result.paths["quarantine"] = join_path(out_dir, "quarantine")
        result.row_counts["quarantine"] = write_parquet_counted(quarantine_bad_rows(raw), result.paths["quarantine"])
    built = build_order_facts(spark, raw, facts_dir, partition_by_month)
    if save:
        result.paths.update(built.paths)
        result.row_counts.update(built.row_counts)
    if score:
        scored = score_order_facts(spark, built.paths["order_facts"], out_dir)
        result.paths.update(scored.paths)
        result.row_counts.update(scored.row_counts)
    _write_mark(spark, out_dir, result.row_counts)
    return result


def _write_mark(spark: SparkSession, out_dir: str, row_counts: dict[str, int]) -> None:
    mark = spark.createDataFrame(sorted(row_counts.items()), MARK_SCHEMA)
    mark.coalesce(1).write.mode("overwrite").json(join_path(out_dir, "_REFRESH_OK"))


def refresh_succeeded(spark: SparkSession, out_dir: str) -> bool:
    """Whether the last refresh into ``out_dir`` finished every stage."""
    mark = join_path(out_dir, "_REFRESH_OK")
    if not path_exists(spark, join_path(mark, "_SUCCESS")):
        return False
    return spark.read.schema(MARK_SCHEMA).json(mark).where(F.col("stage") == UNFINISHED).isEmpty()


def stage_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per written table: ``(stage, row_count)``, counted by Spark over each table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("stage"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
