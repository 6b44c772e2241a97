"""Laws that tie the reports together, and plan properties that keep them scalable."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.populations import sales_by_invoice
from tillroll.plans import customers, rfm, sales
from tillroll.schema import read_tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return read_tables(spark, f"{data_dir}/sf0.01")


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_revenue_breakdowns_sum_to_gross_revenue(tables):
    gross = sales.revenue_summary(tables).first()["gross_revenue"]
    for report in (sales.monthly_revenue, sales.revenue_by_weekday, sales.revenue_by_hour, sales.quarterly_revenue):
        assert _total(report(tables), "revenue") == gross, report.__name__
    by_invoice = sales_by_invoice(tables)
    summary = sales.revenue_summary(tables).first()
    assert by_invoice.count() == summary["total_invoices"]
    assert _total(by_invoice, "units") == summary["total_units_sold"]


def test_segments_and_concentration_agree(tables):
    scored = rfm.rfm_scores(tables).count()
    summary = rfm.rfm_segment_summary(tables)
    assert _total(summary, "customers") == scored
    assert _total(summary, "total_revenue") == _total(customers.revenue_concentration(tables), "total_revenue")
    cohorts = customers.cohort_retention(tables)
    assert cohorts.where(F.col("month_0") != F.col("cohort_size")).count() == 0


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    names = ["rfm_segments", "rank_customers_by_ltv", "order_gap_stats", "top_products_by_quantity", "build_invoice_items"]
    before = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect())) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


REPORT_NAMES = [
    "revenue_summary", "monthly_growth", "top_products_by_revenue", "products_above_average_price",
    "top_customers_by_ltv", "order_gap_stats", "cohort_retention", "rfm_segment_summary",
    "audit_constraints", "build_invoices", "build_customers", "late_line_report",
]


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_plans_evaluate_no_python(spark, data_dir, name):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        getattr(jobs, name)(spark, f"{data_dir}/sf0.001").explain("formatted")
    plan = out.getvalue()
    assert "Physical Plan" in plan
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_results_do_not_depend_on_session_time_zone(spark, data_dir, scratch_dir):
    root = f"{data_dir}/sf0.01"
    names = [
        "build_customers", "late_line_report", "date_range", "monthly_revenue", "revenue_by_hour",
        "revenue_by_weekday", "order_gap_stats", "rfm_values", "new_customers_by_month", "cohort_retention",
    ]

    def run(tag):
        rows = {n: sorted(map(tuple, getattr(jobs, n)(spark, root).collect()), key=str) for n in names}
        rows["hourly"] = sorted(
            map(tuple, jobs.streaming_hourly_revenue_watermark(spark, f"{data_dir}/sf0.001", f"{scratch_dir}/{tag}").collect()),
            key=str,
        )
        return rows

    in_utc = run("utc")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = run("ny")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in in_utc:
        assert in_utc[name] == elsewhere[name], name
