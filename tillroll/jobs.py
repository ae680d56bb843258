"""Ready-to-run jobs over a folder of source tables.

Each job takes a Spark session and a folder holding `retail_lines.parquet`,
`workbook_lines.parquet`, `line_arrivals.parquet` and `report_requests.parquet`
and returns a DataFrame. Jobs that store tables write them under a fresh
folder inside the session's shared checkpoint folder (see `tillroll.session`).
Report jobs read an existing fact table when given its `fact_path`, and write none.
Parameters such as the report filter have defaults so that every job can run
unattended; pass your own to run it for a different report.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, customers, filters, month_ranges, orders, products, quality, retention, revenue
from tillroll.operators.filters import SAMPLE_FILTER, ReportFilter
from tillroll.plans import report
from tillroll.session import run_dir, store
from tillroll.sources.columns import check_required_columns as _check_columns
from tillroll.sources.tables import RETAIL_LINES, WORKBOOK_LINES, read_table

log = logging.getLogger(__name__)

RFM_REFERENCE_DATE = dt.date(2023, 12, 10)


def retail_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export lines as stored."""
    return read_table(spark, folder, RETAIL_LINES)


def retail_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Clean fact lines of the text export."""
    return cleaning.clean_transactions(retail_raw(spark, folder))


def stored_retail_fact(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    """The fact table stored at `fact_path`; without it, the export is cleaned and stored for this run.

    Jobs that read the fact lines several times use this: one parse, then
    columnar scans that prune columns. For a single run the lines stay in the
    order of the export: dealing them out by month first would shuffle them all,
    which takes several times the room of the export.
    """
    from tillroll.sources.warehouse import scan_fact as _scan

    if fact_path:
        return _scan(spark, fact_path)
    return store(retail_fact(spark, folder))


# --- cleaning -----------------------------------------------------------------

def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return retail_fact(spark, folder)


def clean_workbook_lines(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_transactions(read_table(spark, folder, WORKBOOK_LINES))


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    return _check_columns(spark, retail_raw(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.row_counts(retail_raw(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine dropped lines as a table and return them read back."""
    from tillroll.sources.warehouse import write_quarantine

    return write_quarantine(cleaning.rejected_lines(retail_raw(spark, folder)),
                            f"{run_dir(spark, 'quarantine')}/rejected_lines")


# --- metric views -------------------------------------------------------------

def order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_revenue(retail_fact(spark, folder))


def mrr_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.mrr_monthly(retail_fact(spark, folder))


def customer_monthly_active(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_monthly_active(retail_fact(spark, folder))


def buyers_by_month_range(spark: SparkSession, folder: str) -> DataFrame:
    return month_ranges.buyers_by_month_range(retail_fact(spark, folder))


def customer_retention_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_retention_monthly(retail_fact(spark, folder))


def customer_retention_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return retention.customer_retention_as_written(retail_fact(spark, folder))


def aov_overall(spark: SparkSession, folder: str) -> DataFrame:
    return orders.aov_overall(retail_fact(spark, folder))


def aov_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return orders.aov_monthly(retail_fact(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_lifetime_value(retail_fact(spark, folder))


def top_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return products.top_products_by_revenue(retail_fact(spark, folder))


def revenue_by_country_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_by_country_monthly(retail_fact(spark, folder))


# --- retention helpers ----------------------------------------------------------

def month_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return retention.month_pairs(retail_fact(spark, folder))


def retained_customers(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retained_customers(retail_fact(spark, folder))


def retention_series(spark: SparkSession, folder: str, mode: str = retention.CALENDAR) -> DataFrame:
    return retention.retention_series(retail_fact(spark, folder), mode)


def latest_retention(spark: SparkSession, folder: str, mode: str = retention.CALENDAR) -> DataFrame:
    return retention.latest_retention(retail_fact(spark, folder), mode)


def retention_mode_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return retention.retention_mode_comparison(retail_fact(spark, folder))


# --- filters and filtered metrics ---------------------------------------------------

def month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return filters.month_bounds(retail_fact(spark, folder))


def default_filter_range(spark: SparkSession, folder: str) -> DataFrame:
    return filters.default_filter_range(retail_fact(spark, folder))


def country_list(spark: SparkSession, folder: str) -> DataFrame:
    return filters.country_list(retail_fact(spark, folder))


def filtered_lines(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return filters.filtered_lines(retail_fact(spark, folder), flt)


def mrr_filtered(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return revenue.mrr_monthly(filtered_lines(spark, folder, flt))


def aov_filtered(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return orders.aov_by_invoice(filtered_lines(spark, folder, flt))


def clv_filtered(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return customers.customer_lifetime_value(filtered_lines(spark, folder, flt))


def clv_median(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return customers.clv_median(filtered_lines(spark, folder, flt))


def revenue_by_country(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    """Revenue per country in the filter's months, every country shown."""
    return revenue.revenue_by_country(filtered_lines(spark, folder, flt.without_countries()))


def top_products(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER, n: int = 10) -> DataFrame:
    return products.top_products(filtered_lines(spark, folder, flt), n)


def top_products_labeled(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER,
                         n: int = 10) -> DataFrame:
    return products.top_products_labeled(filtered_lines(spark, folder, flt), n)


def current_mrr(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return report.current_mrr(filtered_lines(spark, folder, flt))


def top_product_revenue(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return products.top_product_revenue(filtered_lines(spark, folder, flt))


def kpi_snapshot(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER,
                 mode: str = retention.CALENDAR, fact_path: str | None = None) -> DataFrame:
    return report.kpi_snapshot(stored_retail_fact(spark, folder, fact_path), flt, mode)


def kpi_display(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER,
                mode: str = retention.CALENDAR, fact_path: str | None = None) -> DataFrame:
    return report.kpi_display(kpi_snapshot(spark, folder, flt, mode, fact_path))


def report_tables(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER,
                  mode: str = retention.CALENDAR, top_n: int = 10, fact_path: str | None = None) -> DataFrame:
    return report.report_tables(stored_retail_fact(spark, folder, fact_path), flt, mode, top_n,
                                output_dir=run_dir(spark, "report"))


# --- further analyses ---------------------------------------------------------

def customer_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.customer_monthly_revenue(retail_fact(spark, folder))


def mrr_movements(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.movements import mrr_movements as _movements

    return _movements(retail_fact(spark, folder))


def product_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.product_monthly_revenue(retail_fact(spark, folder))


def country_share(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.country_share(retail_fact(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(retail_fact(spark, folder))


def rfm_table(spark: SparkSession, folder: str, reference_date: dt.date = RFM_REFERENCE_DATE) -> DataFrame:
    return customers.rfm_table(retail_fact(spark, folder), reference_date)


def customer_countries(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_countries(retail_fact(spark, folder))


def description_variants(spark: SparkSession, folder: str) -> DataFrame:
    return products.description_variants(retail_fact(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return products.approx_top_products(retail_fact(spark, folder))


def approx_clv_median(spark: SparkSession, folder: str, flt: ReportFilter = SAMPLE_FILTER) -> DataFrame:
    return customers.approx_clv_median(filtered_lines(spark, folder, flt))


# --- data quality -------------------------------------------------------------

def duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    raw = retail_raw(spark, folder)
    return quality.duplicate_lines(cleaning.clean_transactions(raw), raw.count())


def invoices_spanning_groups(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invoices_spanning_groups(retail_fact(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_lines(retail_raw(spark, folder))


def anonymous_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return quality.anonymous_revenue(retail_raw(spark, folder))


def cancellation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cancellation_summary(retail_raw(spark, folder))


def revenue_reconciliation(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    return quality.revenue_reconciliation(stored_retail_fact(spark, folder, fact_path))


def run_data_tests(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    from tillroll.operators.data_tests import run_data_tests as _tests

    return _tests(stored_retail_fact(spark, folder, fact_path), f"{run_dir(spark, 'data_tests')}/failing_rows")


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.baskets import products_bought_together as _together

    return _together(retail_fact(spark, folder))


def cancelled_purchases(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.baskets import cancelled_purchases as _cancelled

    return _cancelled(retail_raw(spark, folder))


# --- storage ------------------------------------------------------------------

def write_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources.warehouse import write_raw_table as _write_raw

    return _write_raw(retail_raw(spark, folder), f"{run_dir(spark, 'warehouse')}/raw_invoice_lines")


def write_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources.warehouse import write_fact_table as _write_fact

    return _write_fact(retail_fact(spark, folder), f"{run_dir(spark, 'warehouse')}/fct_transactions")


def scan_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table, then read it back through the partition-aware scan."""
    from tillroll.sources.warehouse import scan_fact as _scan, write_fact_table as _write_fact

    path = f"{run_dir(spark, 'warehouse')}/fct_transactions"
    _write_fact(retail_fact(spark, folder), path)
    return _scan(spark, path)


def fact_month_sizes(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources.warehouse import fact_month_sizes as _sizes, write_fact_table as _write_fact

    path = f"{run_dir(spark, 'warehouse')}/fct_transactions"
    _write_fact(retail_fact(spark, folder), path)
    return _sizes(spark, path)


def build_warehouse(
    spark: SparkSession, folder: str, skip_if_exists: bool = False, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the export into the warehouse at `warehouse_dir` (a new one if not given) and return its fact table.

    Readers of `sources.loads.Warehouse` get the load before until both tables of
    this one are complete. With `skip_if_exists`, a complete load is returned and
    nothing is written. Loads that this one replaces are logged, for their owner to delete.
    """
    from tillroll.sources.loads import Warehouse

    warehouse = Warehouse(spark, warehouse_dir or run_dir(spark, "warehouse"))
    if not (skip_if_exists and warehouse.loads()):
        warehouse.load(retail_raw(spark, folder))
        if replaced := warehouse.expire(keep=1):
            log.info("no longer needed: %s", replaced)
    return warehouse.fact()


def export_stored_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export into a warehouse, then export its metric views from a session that only knows the location."""
    from tillroll.plans.metric_export import export_metrics
    from tillroll.sources.loads import Warehouse

    base = run_dir(spark, "metric_export")
    Warehouse(spark, f"{base}/warehouse").load(retail_raw(spark, folder))
    return export_metrics(spark.newSession(), f"{base}/warehouse", f"{base}/exported")


def register_metric_views(spark: SparkSession, folder: str, mode: str = retention.CALENDAR, fact_path: str | None = None) -> DataFrame:
    from tillroll.plans.views import register_metric_views as _register, view_row_counts

    _register(stored_retail_fact(spark, folder, fact_path), mode)
    return view_row_counts(spark)


def list_relations(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.plans.views import list_relations as _list, register_metric_views as _register
    from tillroll.plans.views import register_stored_tables
    from tillroll.plans.warehouse_job import build_warehouse as _build

    built = _build(retail_raw(spark, folder), run_dir(spark, "warehouse"))
    register_stored_tables(spark, built.raw_path, built.fact_path)
    _register(built.fact)
    return _list(spark)


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    from tillroll.sources.warehouse import preview as _preview

    return _preview(write_fact_table(spark, folder), n)


# --- report requests in batch ---------------------------------------------------

def _requests(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources.tables import REPORT_REQUESTS

    return read_table(spark, folder, REPORT_REQUESTS)


def kpi_snapshot_per_request(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    from tillroll.plans import requests as rq

    result = rq.kpi_snapshot_per_request(_requests(spark, folder), stored_retail_fact(spark, folder, fact_path))
    return rq.write_per_request(result, f"{run_dir(spark, 'requests')}/kpi_snapshot")


def mrr_per_request(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    from tillroll.plans import requests as rq

    return rq.mrr_per_request(_requests(spark, folder), stored_retail_fact(spark, folder, fact_path))


def top_products_per_request(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    from tillroll.plans import requests as rq

    return rq.top_products_per_request(_requests(spark, folder), stored_retail_fact(spark, folder, fact_path))


def revenue_by_country_per_request(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    from tillroll.plans import requests as rq

    return rq.revenue_by_country_per_request(_requests(spark, folder), stored_retail_fact(spark, folder, fact_path))


def report_tables_per_request(spark: SparkSession, folder: str, fact_path: str | None = None) -> DataFrame:
    from tillroll.plans import requests as rq

    result = rq.report_tables_per_request(_requests(spark, folder), stored_retail_fact(spark, folder, fact_path))
    return rq.write_per_request(result, f"{run_dir(spark, 'requests')}/report_tables", partition_by="request_id")


# --- delivery feed ------------------------------------------------------------

FEED_CUTOFF = dt.datetime(2023, 6, 1)
LATE_BOUND_DAYS = 7


def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.sources.tables import LINE_ARRIVALS

    return read_table(spark, folder, LINE_ARRIVALS)


def _run_feed(spark: SparkSession, folder: str, rollups: tuple[str, ...] = ()):
    from tillroll.sources.tables import LINE_ARRIVALS, table_files
    from tillroll.streaming.upsert import run_upsert

    base = run_dir(spark, "feed")
    source, pattern = table_files(spark, folder, LINE_ARRIVALS)
    return run_upsert(spark, source, f"{base}/tables", f"{base}/checkpoint", file_pattern=pattern, rollups=rollups)


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming.upsert import current_lines

    job = _run_feed(spark, folder)
    return current_lines(spark, job.versions_path)


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_feed(spark, folder, ("monthly_revenue",))
    return job.read_rollup(spark, "monthly_revenue").filter("lines > 0").select("invoice_month", "mrr")


def stream_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    job = _run_feed(spark, folder, ("monthly_active",))
    return job.read_rollup(spark, "monthly_active").filter("active_customers > 0")


def stream_daily_revenue_late_cut(spark: SparkSession, folder: str, bound_days: int = LATE_BOUND_DAYS) -> DataFrame:
    from tillroll.sources.tables import LINE_ARRIVALS, table_files
    from tillroll.streaming.upsert import daily_revenue, run_late_cut

    base = run_dir(spark, "feed_late_cut")
    source, pattern = table_files(spark, folder, LINE_ARRIVALS)
    on_time = run_late_cut(spark, source, f"{base}/tables", f"{base}/checkpoint", file_pattern=pattern,
                           bound_days=bound_days)
    return daily_revenue(spark.read.parquet(on_time), bound_days)


def merge_arrivals_into_fact(
    spark: SparkSession, folder: str, cutoff: dt.datetime = FEED_CUTOFF, fact_path: str | None = None
) -> DataFrame:
    """Merge the feed into the fact table at `fact_path`, which is built from the export where there is none yet."""
    from tillroll.streaming.history import merge_arrivals, store_export_fact

    path = fact_path or f"{run_dir(spark, 'merge')}/fct_transactions"
    store_export_fact(retail_raw(spark, folder), path)
    return merge_arrivals(path, _arrivals(spark, folder), cutoff)


def monthly_revenue_as_of_close(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming.history import monthly_revenue_as_of_close as _as_of_close

    return _as_of_close(_arrivals(spark, folder))


def feed_quality_daily(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.streaming.history import feed_quality_daily as _quality

    return _quality(_arrivals(spark, folder))


def combined_fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """All three line sources as one fact table, stored partitioned by month and read back."""
    from tillroll.streaming.history import combined_fact_table as _combined

    combined = _combined(retail_raw(spark, folder), read_table(spark, folder, WORKBOOK_LINES),
                         _arrivals(spark, folder))
    path = f"{run_dir(spark, 'combined')}/fct_all_sources"
    (combined.hint("rebalance", "invoice_month").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("invoice_month").parquet(path))
    return spark.read.schema(combined.schema).parquet(path).select(*combined.columns)


# --- sketches -----------------------------------------------------------------

def approx_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.approximate import approx_active_customers as _approx

    return _approx(retail_fact(spark, folder))


def approx_order_value_deciles(spark: SparkSession, folder: str) -> DataFrame:
    from tillroll.operators.approximate import approx_order_value_deciles as _deciles

    return _deciles(retail_fact(spark, folder))


def rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines dropped by cleaning, counted per first broken rule."""
    return cleaning.rejection_counts(cleaning.rejected_lines(retail_raw(spark, folder)))


# --- scoring --------------------------------------------------------------------

SCORING_HISTORY_END = dt.date(2023, 5, 31)


def next_month_buyer_scores(spark: SparkSession, folder: str,
                            history_end: dt.date = SCORING_HISTORY_END) -> DataFrame:
    from tillroll.operators.scoring import next_month_buyer_scores as _scores

    return _scores(retail_fact(spark, folder), history_end)
