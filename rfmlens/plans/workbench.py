"""Shared, materialised stages for queries over one folder of raw exports."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rfmlens.operators.cleaning import clean_customers, delivered_orders
from rfmlens.operators.facts import assemble_order_facts
from rfmlens.operators.scoring import rfm_metrics, score_customers
from rfmlens.operators.totals import item_totals, payment_totals
from rfmlens.plans.refresh import build_order_facts
from rfmlens.plans.storage import join_path, new_run_folder, write_parquet
from rfmlens.sources.tables import RawTables, read_raw_parquet, require_all


class Workbench:
    """Raw tables of one folder, plus the facts and scores derived from them.

    The fact table, the per-person metrics and the scores feed many panels and are each read
    several times by one plan (snapshot, quartiles, scores, cohorts), so each is written once
    as a Parquet table in a fresh folder under the shared checkpoint folder. Later plans read
    those files with column pruning and filter pushdown instead of re-running the joins, and
    a lost executor cannot force a re-run from the raw exports.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, work_dir: str | None = None):
        self.spark = spark
        self.raw = raw
        self._work_dir = work_dir

    @cached_property
    def work_dir(self) -> str:
        return self._work_dir or new_run_folder(self.spark, prefix="work")

    def _stored(self, name: str, df: DataFrame) -> DataFrame:
        path = join_path(self.work_dir, name)
        write_parquet(df, path)
        return self.spark.read.parquet(path)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Workbench":
        return cls(spark, read_raw_parquet(spark, folder))

    @cached_property
    def customers_clean(self) -> DataFrame:
        return clean_customers(self.raw.customers)

    @cached_property
    def payments_agg(self) -> DataFrame:
        return payment_totals(self.raw.payments)

    @cached_property
    def items_agg(self) -> DataFrame:
        return item_totals(self.raw.lines)

    @cached_property
    def delivered(self) -> DataFrame:
        return delivered_orders(self.raw.orders)

    @cached_property
    def facts_plan(self) -> DataFrame:
        """The fact table as a lazy plan, for queries that read it once."""
        require_all(self.raw)
        return assemble_order_facts(self.delivered, self.customers_clean, self.payments_agg, self.items_agg)

    @cached_property
    def facts(self) -> DataFrame:
        """The fact table written once, for queries that read it several times.

        Built by the refresh job's fact stage: side tables and hot accounts are written as
        concurrent jobs, then the fact join reads them back.
        """
        built = build_order_facts(self.spark, self.raw, join_path(self.work_dir, "facts_stage"))
        return self.spark.read.parquet(built.paths["order_facts"])

    @cached_property
    def purchases(self) -> DataFrame:
        """The fact rows without their line totals, written once.

        Scores, cohorts and most panels need no more, so the order lines are never read for them.
        """
        return self._stored("purchases", self.facts_plan.drop("total_price", "total_freight"))

    @cached_property
    def metrics(self) -> DataFrame:
        return self._stored("rfm_metrics", rfm_metrics(self.purchases))

    @cached_property
    def rfm(self) -> DataFrame:
        return self._stored("rfm", score_customers(self.metrics))

    def score(self, facts: DataFrame) -> DataFrame:
        """Scores of the persons in the given fact rows, from metrics that are written once."""
        folder = new_run_folder(self.spark, self.work_dir, prefix="metrics")
        write_parquet(rfm_metrics(facts), folder)
        return score_customers(self.spark.read.parquet(folder))
