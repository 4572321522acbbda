"""Every query over one folder of raw exports, as functions of ``(spark, folder)``.

``folder`` holds ``customer_records``, ``purchase_orders``, ``order_payments`` and
``order_lines`` as Parquet. Queries that write (refresh stages, exports, upserts) write into
a fresh folder under the session's shared checkpoint folder and return what they stored.
Each function uses the default dashboard filter; the operators in :mod:`rfmlens.operators`
take any :class:`~rfmlens.filters.ReportFilter`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlens import schemas
from rfmlens.filters import ReportFilter
from rfmlens.operators import cleaning, cohorts, history, loyalty, operations, profiling, quality, reports, scoring
from rfmlens.operators.cleaning import clean_customers as _clean_customers
from rfmlens.operators.totals import item_totals as _item_totals
from rfmlens.operators.totals import payment_totals as _payment_totals
from rfmlens.plans import linking, refresh
from rfmlens.plans.storage import join_path, new_run_folder, write_parquet
from rfmlens.plans.workbench import Workbench
from rfmlens.sources.csv_io import export_and_read_back
from rfmlens.sources.tables import input_schema_report, read_raw_parquet

_DEFAULT = ReportFilter()


def _wb(spark: SparkSession, folder: str) -> Workbench:
    return Workbench.from_folder(spark, folder)


# -- cleaning -------------------------------------------------------------------------------


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_customers(read_raw_parquet(spark, folder).customers)


def parse_order_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.parse_order_timestamps(read_raw_parquet(spark, folder).orders)


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_orders(read_raw_parquet(spark, folder).orders)


def delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.delivered_orders(read_raw_parquet(spark, folder).orders)


def fulfilment_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fulfilment_orders(read_raw_parquet(spark, folder).orders)


def payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order payment totals, written as the ``payments_agg`` side table and read back."""
    out = join_path(new_run_folder(spark), "payments_agg")
    _payment_totals(read_raw_parquet(spark, folder).payments).write.parquet(out)
    return spark.read.parquet(out)


def item_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-order line totals, written as the ``items_agg`` side table and read back."""
    out = join_path(new_run_folder(spark), "items_agg")
    _item_totals(read_raw_parquet(spark, folder).lines).write.parquet(out)
    return spark.read.parquet(out)


def item_totals_without_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Line totals from a line export that has no freight column."""
    return _item_totals(read_raw_parquet(spark, folder).lines.drop("freight_value"))


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table beside the clean outputs and return it."""
    out = new_run_folder(spark)
    raw = read_raw_parquet(spark, folder)
    _clean_customers(raw.customers).write.parquet(join_path(out, "customers_clean"))
    quality.quarantine_bad_rows(raw).write.parquet(join_path(out, "quarantine"))
    return spark.read.parquet(join_path(out, "quarantine"))


# -- facts, scoring and refresh -------------------------------------------------------------


def order_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the fact table and its three side tables; return the stored facts."""
    result = refresh.build_order_facts(spark, read_raw_parquet(spark, folder), new_run_folder(spark))
    return spark.read.parquet(result.paths["order_facts"])


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Score every person and return the stored ``rfm`` table."""
    return _wb(spark, folder).rfm


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    result = refresh.full_refresh(spark, read_raw_parquet(spark, folder), new_run_folder(spark))
    return spark.read.parquet(result.paths["rfm"])


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the five tables a full refresh writes, counted over the written tables."""
    result = refresh.full_refresh(spark, read_raw_parquet(spark, folder), new_run_folder(spark))
    return refresh.stage_row_counts({s: spark.read.parquet(result.paths[s]) for s in refresh.STAGES})


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.snapshot(_wb(spark, folder).facts_plan)


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return _wb(spark, folder).metrics


def rfm_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.quartile_table(_wb(spark, folder).metrics, exact=True)


def rfm_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.quartile_table(_wb(spark, folder).metrics, exact=False)


def rfm_segments_approx(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_customers(_wb(spark, folder).metrics, exact=False)


def rfm_as_of(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return scoring.rfm_as_of(wb.purchases, history.DEFAULT_CUTOFF, wb.score)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return history.segment_migration(wb.purchases, score=wb.score).drop("Monetary")


def segment_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return history.segment_transition_matrix(wb.purchases, score=wb.score)


# -- filters and cohorts --------------------------------------------------------------------


def filter_segments(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.filter_segments(_wb(spark, folder).rfm, _DEFAULT.segments)


def filter_states(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.filter_states(_wb(spark, folder).facts_plan, _DEFAULT.states)


def filter_dates(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.filter_dates(_wb(spark, folder).facts_plan, _DEFAULT.start, _DEFAULT.end)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.filter_orders(_wb(spark, folder).facts_plan, _DEFAULT)


def cohort(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return cohorts.cohort(wb.rfm, wb.purchases, _DEFAULT)


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return cohorts.filter_options(wb.rfm, wb.purchases)


def purchase_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return cohorts.purchase_date_bounds(_wb(spark, folder).facts_plan)


# -- report panels --------------------------------------------------------------------------


def _cohort(wb: Workbench, flt: ReportFilter = _DEFAULT) -> DataFrame:
    return cohorts.cohort(wb.rfm, wb.purchases, flt)


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpis(_cohort(_wb(spark, folder)))


def kpis_by_state(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return reports.kpis_by_state(wb.rfm, wb.purchases, _DEFAULT)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_summary(_cohort(_wb(spark, folder)))


def segment_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.segment_revenue_share(_cohort(_wb(spark, folder)))


def rfm_scatter(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_scatter(_cohort(_wb(spark, folder)))


def histogram_recency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.histogram_recency(_cohort(_wb(spark, folder)))


def histogram_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.histogram_frequency(_cohort(_wb(spark, folder)))


def histogram_monetary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.histogram_monetary(_cohort(_wb(spark, folder)))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers(_cohort(_wb(spark, folder)), 25)


def top_customers_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_customers_per_segment(_cohort(_wb(spark, folder)), 25)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trend(_wb(spark, folder).facts_plan, _DEFAULT)


def daily_trend_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_trend_by_state(_wb(spark, folder).facts_plan, _DEFAULT)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_trend(_wb(spark, folder).facts_plan, _DEFAULT)


def state_trend_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.state_trend_share(_wb(spark, folder).facts_plan, _DEFAULT)


def report_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the figures of every mix of month, state and segment, and return the stored table."""
    wb = _wb(spark, folder)
    out = join_path(wb.work_dir, "report_cube")
    reports.report_cube(wb.purchases, wb.rfm).write.parquet(out)
    return spark.read.parquet(out)


def payment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_mix(read_raw_parquet(spark, folder).payments)


def payment_mix_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return reports.payment_mix_by_segment(wb.raw.payments, wb.purchases, wb.rfm)


def state_segment_matrix(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return reports.state_segment_matrix(wb.rfm, wb.purchases, _DEFAULT.start, _DEFAULT.end)


def cohort_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the default cohort as CSV and return the rows read back from the files."""
    out = join_path(new_run_folder(spark), "cohort_csv")
    return export_and_read_back(spark, _cohort(_wb(spark, folder)), out)


def orders_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the filtered fact rows as CSV and return the rows read back from the files."""
    out = join_path(new_run_folder(spark), "orders_csv")
    return export_and_read_back(spark, cohorts.filter_orders(_wb(spark, folder).facts, _DEFAULT), out)


# -- repeat purchases and operations --------------------------------------------------------


def customer_lifetime_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.purchase_gaps(_wb(spark, folder).facts_plan)


def purchase_retention(spark: SparkSession, folder: str) -> DataFrame:
    return loyalty.purchase_retention(_wb(spark, folder).facts_plan)


def repurchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The forecast from purchases that are written once, since persons are both learned from and judged."""
    return loyalty.repurchase_forecast(_wb(spark, folder).purchases)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return operations.delivery_performance(wb.raw.orders, wb.customers_clean)


def seller_concentration(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return operations.seller_concentration(wb.raw.lines, wb.delivered, wb.raw.payments)


def behaviour_groups(spark: SparkSession, folder: str) -> DataFrame:
    from rfmlens.operators import behaviour

    return behaviour.behaviour_groups(_wb(spark, folder).rfm)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return operations.products_bought_together(wb.raw.lines, wb.delivered, wb.raw.payments)


def linked_persons(spark: SparkSession, folder: str) -> DataFrame:
    work = new_run_folder(spark, prefix="linked")

    def store(df: DataFrame) -> DataFrame:
        path = new_run_folder(spark, work, prefix="round")
        write_parquet(df, path)
        return spark.read.parquet(path)

    return linking.linked_persons(read_raw_parquet(spark, folder).customers, store)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_parquet(spark, folder)
    return operations.late_arrivals(raw.orders, raw.payments)


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return operations.revenue_reconciliation(wb.raw.orders, wb.raw.payments, wb.customers_clean)


# -- profiling and data quality -------------------------------------------------------------


def order_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_counts(read_raw_parquet(spark, folder).orders, "order_status")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return profiling.null_counts(
        {schemas.PAYMENTS: wb.raw.payments, schemas.LINES: wb.raw.lines, "order_facts": wb.facts_plan}
    )


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_count(read_raw_parquet(spark, folder).as_dict())


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return profiling.table_profile({**wb.raw.as_dict(), "order_facts": wb.facts_plan})


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview(read_raw_parquet(spark, folder).orders)


def input_schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    return input_schema_report(spark, read_raw_parquet(spark, folder).as_dict())


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return quality.orphan_orders(wb.facts_plan, wb.raw.customers)


def unpaid_delivered_orders(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_parquet(spark, folder)
    return quality.unpaid_delivered_orders(cleaning.delivered_orders(raw.orders), raw.payments)


def payment_item_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    wb = _wb(spark, folder)
    return quality.payment_item_mismatch(wb.delivered, wb.payments_agg, wb.items_agg)


def conflicting_customer_records(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw_parquet(spark, folder)
    return quality.conflicting_customer_records(raw.customers, _clean_customers(raw.customers))


def multi_state_persons(spark: SparkSession, folder: str) -> DataFrame:
    return quality.multi_state_persons(_clean_customers(read_raw_parquet(spark, folder).customers))


def repeated_order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_order_rows(read_raw_parquet(spark, folder).orders)


def distinct_persons_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct trimmed person ids over all raw customer records."""
    from rfmlens.functions import blank_to_null

    persons = read_raw_parquet(spark, folder).customers.select(blank_to_null("customer_unique_id").alias("p"))
    return profiling.distinct_persons_estimate(persons, "p")


def persons_per_state_approx(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_customers(read_raw_parquet(spark, folder).customers)
    return (
        clean.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_state")
        .agg(profiling.distinct_estimate("customer_unique_id").alias("persons_estimate"))
    )


def dashboard_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel for the default filter, with both CSV exports written."""
    from rfmlens.plans.dashboard import build_dashboard, export_dashboard, panel_measures

    wb = _wb(spark, folder)
    out = new_run_folder(spark, prefix="dashboard")
    panels = build_dashboard(wb.score(wb.facts), wb.facts, out, _DEFAULT)
    export_dashboard(panels, out)
    return panel_measures(panels)
