"""Job entry points: each takes a SparkSession and the folder holding the tables.

``root`` holds one Parquet dataset per table, named ``<table>.parquet``:
the raw export ``raw_lines`` and the five warehouse tables.  Each function
reads only what it needs and returns the result as a DataFrame.  Jobs that
store tables take an optional ``target`` folder; by default they write to a
new folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parse import parse_customer_id
from tillroll.operators import clean, merge, normalize, populations, quality, repair
from tillroll.plans import (
    approx,
    baskets,
    bridge,
    corrections,
    customers,
    descriptions,
    forecast,
    home_country,
    lifetime,
    load,
    migration,
    models,
    overlap,
    overview,
    pricing,
    recommend,
    returns,
    rfm,
    sales,
    sequences,
    suite,
    waiting,
)
from tillroll.schema import RetailTables, read_raw_lines, read_tables
from tillroll.session import fresh_dir
from tillroll.sources import warehouse
from tillroll.streaming import dormant, feed, hourly, refresh


def _tables(spark: SparkSession, root: str) -> RetailTables:
    return read_tables(spark, root)


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return clean.standardize_raw(read_raw_lines(spark, root))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return clean.valid_lines(_raw(spark, root))


def _staged_valid(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines written once to the shared checkpoint folder, for jobs that read them several times."""
    return load.stage_valid_lines(spark, clean.standardize_raw(read_raw_lines(spark, root)))


# Basic reports.


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return overview.table_row_counts(_tables(spark, root))


def date_range(spark: SparkSession, root: str) -> DataFrame:
    return overview.date_range(_tables(spark, root))


def cancellation_share(spark: SparkSession, root: str) -> DataFrame:
    return overview.cancellation_share(_tables(spark, root))


def guest_share(spark: SparkSession, root: str) -> DataFrame:
    return overview.guest_share(_tables(spark, root))


def top_countries_by_invoices(spark: SparkSession, root: str) -> DataFrame:
    return overview.top_countries_by_invoices(_tables(spark, root))


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return overview.top_products_by_quantity(_tables(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return overview.top_products_by_revenue(_tables(spark, root))


def monthly_order_trend(spark: SparkSession, root: str) -> DataFrame:
    return overview.monthly_order_trend(_tables(spark, root))


def products_above_average_price(spark: SparkSession, root: str) -> DataFrame:
    return overview.products_above_average_price(_tables(spark, root))


def frequent_customers(spark: SparkSession, root: str) -> DataFrame:
    return overview.frequent_customers(_tables(spark, root))


# Sales reports.


def revenue_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_summary(_tables(spark, root))


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue(_tables(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_growth(_tables(spark, root))


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_country(_tables(spark, root))


def revenue_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_weekday(_tables(spark, root))


def revenue_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return sales.revenue_by_hour(_tables(spark, root))


def cancellation_rate_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.cancellation_rate_by_country(_tables(spark, root))


def quarterly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return sales.quarterly_revenue(_tables(spark, root))


def sales_by_invoice(spark: SparkSession, root: str) -> DataFrame:
    return populations.sales_by_invoice(_tables(spark, root))


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    return sales.monthly_revenue_by_country(_tables(spark, root))


def product_return_summary(spark: SparkSession, root: str) -> DataFrame:
    return sales.product_return_summary(_tables(spark, root))


# Customer reports.


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_customers_by_month(_tables(spark, root))


def purchase_frequency(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_frequency(_tables(spark, root))


def top_customers_by_ltv(spark: SparkSession, root: str) -> DataFrame:
    return customers.top_customers_by_ltv(_tables(spark, root))


def order_gap_stats(spark: SparkSession, root: str) -> DataFrame:
    return customers.order_gap_stats(_tables(spark, root))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_retention(_tables(spark, root))


def revenue_concentration(spark: SparkSession, root: str) -> DataFrame:
    return customers.revenue_concentration(_tables(spark, root))


def rank_customers_by_ltv(spark: SparkSession, root: str) -> DataFrame:
    return customers.rank_customers_by_ltv(_tables(spark, root))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_profile(_tables(spark, root))


def multi_country_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.multi_country_customers(_tables(spark, root))


# RFM reports.


def rfm_values(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_values(_tables(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_scores(_tables(spark, root))


def rfm_segments(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segments(_tables(spark, root))


def rfm_segment_summary(spark: SparkSession, root: str) -> DataFrame:
    return rfm.rfm_segment_summary(_tables(spark, root))


def run_report_suite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the twenty-eight reports on ``root``'s warehouse, writing each under ``target``."""
    return suite.run_report_suite(_tables(spark, root), target or fresh_dir(spark, "reports"))


# Cleaning the raw export (``root/raw_lines.parquet``).


def coerce_types(spark: SparkSession, root: str) -> DataFrame:
    return clean.coerce_types(_raw(spark, root))


def drop_invalid_lines(spark: SparkSession, root: str) -> DataFrame:
    return clean.drop_invalid_lines(clean.coerce_types(_raw(spark, root)))


def add_line_total(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root).select("line_seq", "line_total")


def flag_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return _valid(spark, root).select("line_seq", "is_cancelled")


def parse_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    return _raw(spark, root).select("line_seq", parse_customer_id(F.col("customer_id")).alias("customer_id"))


# Building the tables.  Builders that read the valid lines more than once
# read them from a staged copy instead of re-parsing the export each time.


def build_countries(spark: SparkSession, root: str) -> DataFrame:
    return normalize.build_countries(_valid(spark, root))


def build_customers(spark: SparkSession, root: str) -> DataFrame:
    valid = _staged_valid(spark, root)
    return normalize.build_customers(valid, normalize.build_countries(valid))


def build_products(spark: SparkSession, root: str) -> DataFrame:
    return normalize.build_products(_valid(spark, root))


def build_invoices(spark: SparkSession, root: str) -> DataFrame:
    valid = _staged_valid(spark, root)
    return normalize.build_invoices(valid, normalize.build_countries(valid))


def build_invoice_items(spark: SparkSession, root: str) -> DataFrame:
    return normalize.build_invoice_items(_staged_valid(spark, root))


# Merging a new export into stored tables.


def merge_countries(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_countries(_tables(spark, root).countries, normalize.build_countries(_valid(spark, root)))


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    stored = _tables(spark, root)
    return merge.merge_customers(stored.customers, load.incoming_customers(_staged_valid(spark, root), stored))


def merge_products(spark: SparkSession, root: str) -> DataFrame:
    return merge.merge_products(_tables(spark, root).products, normalize.build_products(_valid(spark, root)))


def merge_invoices(spark: SparkSession, root: str) -> DataFrame:
    stored = _tables(spark, root)
    return merge.merge_invoices(stored.invoices, load.incoming_invoices(_staged_valid(spark, root), stored))


# Loading and storing.


def load_retail_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Build the warehouse from ``root``'s raw export into ``target``."""
    return load.load_retail_feed(spark, _raw(spark, root), target or fresh_dir(spark, "warehouse"))


def append_retail_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge ``root``'s raw export into a copy of ``root``'s warehouse at ``target``.

    The warehouse under ``root`` is left as it is; ``target`` receives the
    copy and then the merged rows.
    """
    target = target or fresh_dir(spark, "warehouse")
    load.copy_warehouse(spark, root, target)
    return load.append_retail_feed(spark, _raw(spark, root), target)


def write_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    stored = warehouse.write_tables(_tables(spark, root), target or fresh_dir(spark, "warehouse"))
    return overview.table_row_counts(stored)


def write_clustered(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = warehouse.write_clustered(_tables(spark, root), target or fresh_dir(spark, "clustered"), buckets)
    return overview.table_row_counts(stored)


# Data quality.


def audit_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_constraints(_tables(spark, root))


def orphan_rows_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_rows_report(_tables(spark, root))


def invalid_line_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the rejected lines with their reasons to a quarantine table and return it read back."""
    path = target or fresh_dir(spark, "quarantine")
    quality.invalid_line_report(_raw(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_line_report(_raw(spark, root))


def reloaded_item_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.reloaded_item_report(_tables(spark, root).invoice_items)


def invoice_consistency_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.invoice_consistency_report(_valid(spark, root))


def late_line_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.late_line_report(_staged_valid(spark, root))


def description_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.description_variants(_tables(spark, root).invoice_items)


# Streaming.  The raw export's files are read as a stream.


def _raw_glob(root: str) -> str:
    """The export's files as a glob, as the file stream source wants a folder or pattern."""
    return f"{root}/raw_lines*.parquet"


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_retail_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream-warehouse")
    _run_to_end(feed.stream_retail_feed(spark, _raw_glob(root), target, f"{target}/_checkpoint", files_per_batch=None))
    feed.store_tables(spark, target)
    return feed.stored_row_counts(spark, target)


def streaming_monthly_revenue(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream-monthly")
    _run_to_end(refresh.streaming_monthly_revenue(spark, _raw_glob(root), target, f"{target}/_checkpoint", files_per_batch=None))
    return spark.read.parquet(f"{target}/monthly_revenue").orderBy("month")


def rfm_incremental_refresh(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stream ``root``'s export into a copy of ``root``'s warehouse, keeping RFM segments current."""
    target = target or fresh_dir(spark, "rfm-refresh")
    refresh.prepare_refresh_warehouse(spark, root, target)
    _run_to_end(refresh.rfm_incremental_refresh(spark, _raw_glob(root), target, f"{target}/_checkpoint", files_per_batch=None))
    return spark.read.parquet(f"{target}/rfm_segments")


def streaming_hourly_revenue_watermark(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "stream-hourly")
    _run_to_end(
        hourly.streaming_hourly_revenue_watermark(
            spark, _raw_glob(root), f"{target}/hourly", f"{target}/_checkpoint", files_per_batch=None
        )
    )
    return spark.read.parquet(f"{target}/hourly").orderBy("hour_start")


def dormant_customer_alerts(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    target = target or fresh_dir(spark, "dormant-customers")
    source = f"{root}/invoices*.parquet"
    _run_to_end(dormant.dormant_customer_alerts(spark, source, f"{target}/alerts", f"{target}/_checkpoint"))
    return spark.read.schema(dormant.ALERTS).parquet(f"{target}/alerts")


# Approximate reports and learned models.


def customer_overlap(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the daily customer summaries, then compare months by these alone."""
    path = target or fresh_dir(spark, "customer-summaries")
    overlap.daily_customer_summaries(_tables(spark, root)).write.mode("overwrite").parquet(path)
    return overlap.customer_overlap(spark.read.parquet(path))


def approx_active_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_active_customers_by_month(_tables(spark, root))


def approx_distinct_customers_by_country(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_by_country(_tables(spark, root))


def approx_invoice_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_invoice_value_quantiles(_tables(spark, root))


def approx_top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products_by_quantity(_tables(spark, root))


def approx_rfm_quintile_scores(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_rfm_quintile_scores(_tables(spark, root))


def rfm_cluster_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.rfm_cluster_segments(_tables(spark, root))


def churn_risk_model(spark: SparkSession, root: str) -> DataFrame:
    return models.churn_risk_model(_tables(spark, root))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    return recommend.recommend_products(_tables(spark, root))


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    return forecast.forecast_product_demand(_tables(spark, root))


def expected_customer_value(spark: SparkSession, root: str) -> DataFrame:
    return lifetime.expected_customer_value(_tables(spark, root))


def time_to_next_order(spark: SparkSession, root: str) -> DataFrame:
    return waiting.time_to_next_order(_tables(spark, root))


def customer_revenue_bridge(spark: SparkSession, root: str) -> DataFrame:
    return bridge.customer_revenue_bridge(_tables(spark, root))


def price_response(spark: SparkSession, root: str) -> DataFrame:
    return pricing.price_response(_tables(spark, root))


def similar_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return descriptions.similar_descriptions(_tables(spark, root))


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    return sequences.purchase_sequences(_tables(spark, root))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    return sales.basket_size_distribution(_tables(spark, root))


def repeat_purchase_interval_by_segment(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_interval_by_segment(_tables(spark, root))


def customer_country_history(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the history, so that later jobs can look up any date (``home_country.home_at``), and return it."""
    path = target or fresh_dir(spark, "country-history")
    home_country.customer_country_history(_tables(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_value_migration(spark: SparkSession, root: str) -> DataFrame:
    return migration.customer_value_migration(_tables(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return baskets.products_bought_together(_tables(spark, root))


def match_cancellations(spark: SparkSession, root: str) -> DataFrame:
    return returns.match_cancellations(_tables(spark, root))


def reconcile_retail_feed(spark: SparkSession, root: str) -> DataFrame:
    """Compare ``root``'s raw export with its warehouse, invoice by invoice."""
    return repair.reconcile_retail_feed(_staged_valid(spark, root), _tables(spark, root))


def apply_feed_corrections(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply ``root``'s export to ``root``'s warehouse and store the result under ``target``."""
    raw, target = clean.standardize_raw(read_raw_lines(spark, root)), target or fresh_dir(spark, "corrected")
    return corrections.apply_feed_corrections(spark, raw, _tables(spark, root), target)


def repair_stored_lines(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store ``root``'s lines without reloads and orphans under ``target``, and the removed lines beside them."""
    return repair.repair_stored_lines(_tables(spark, root), target or fresh_dir(spark, "repaired"))
