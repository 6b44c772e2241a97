"""Run the twenty-eight reports on a stored warehouse and write each result under its name.

The two shared bases are computed once and staged as Parquet in the shared
checkpoint folder: sales at invoice grain (the input of every revenue
report) and the scored RFM customers (the input of the four RFM reports,
whose quintiles need three distributed sorts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.populations import sales_by_invoice
from tillroll.plans import customers, overview, rfm, sales
from tillroll.schema import RetailTables
from tillroll.session import fresh_dir


def _stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def report_suite(t: RetailTables, spark: SparkSession) -> dict[str, DataFrame]:
    """The twenty-eight reports with default parameters, sharing staged bases."""
    base = _stage(spark, sales_by_invoice(t), "sales-by-invoice")
    scored = _stage(spark, rfm.score_rfm(rfm.rfm_base(t, sales=base)), "rfm-scored")
    segments = rfm.segments_from(scored)
    return {
        "table_row_counts": overview.table_row_counts(t),
        "date_range": overview.date_range(t),
        "cancellation_share": overview.cancellation_share(t),
        "guest_share": overview.guest_share(t),
        "top_countries_by_invoices": overview.top_countries_by_invoices(t),
        "top_products_by_quantity": overview.top_products_by_quantity(t),
        "top_products_by_revenue": overview.top_products_by_revenue(t),
        "monthly_order_trend": overview.monthly_order_trend(t),
        "products_above_average_price": overview.products_above_average_price(t),
        "frequent_customers": overview.frequent_customers(t),
        "revenue_summary": sales.revenue_summary(t, base),
        "monthly_revenue": sales.monthly_revenue(t, base),
        "monthly_growth": sales.monthly_growth(t, base),
        "revenue_by_country": sales.revenue_by_country(t, sales=base),
        "revenue_by_weekday": sales.revenue_by_weekday(t, base),
        "revenue_by_hour": sales.revenue_by_hour(t, base),
        "cancellation_rate_by_country": sales.cancellation_rate_by_country(t),
        "quarterly_revenue": sales.quarterly_revenue(t, base),
        "new_customers_by_month": customers.new_customers_by_month(t),
        "purchase_frequency": customers.purchase_frequency(t),
        "top_customers_by_ltv": customers.top_customers_by_ltv(t, sales=base),
        "order_gap_stats": customers.order_gap_stats(t),
        "cohort_retention": customers.cohort_retention(t),
        "revenue_concentration": customers.revenue_concentration(t, sales=base),
        "rfm_values": rfm.rfm_values(t, sales=base),
        "rfm_scores": rfm.scores_from(scored),
        "rfm_segments": segments,
        "rfm_segment_summary": rfm.summarize_segments(segments),
    }


def run_report_suite(t: RetailTables, target: str) -> DataFrame:
    """Write every report to ``target/<report>`` and return (report, row_count) read back."""
    spark = t.countries.sparkSession
    counts = []
    for name, df in report_suite(t, spark).items():
        df.write.mode("overwrite").parquet(f"{target}/{name}")
        counts.append(
            spark.read.parquet(f"{target}/{name}")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("report"), "row_count")
        )
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result


# Reference SQL (DuckDB): the row count of every report, from each report's own reference SQL.
def _suite_sql() -> str:
    from tillroll.plans import customers as C
    from tillroll.plans import overview as O
    from tillroll.plans import rfm as R
    from tillroll.plans import sales as S

    names = [
        "table_row_counts", "date_range", "cancellation_share", "guest_share",
        "top_countries_by_invoices", "top_products_by_quantity", "top_products_by_revenue",
        "monthly_order_trend", "products_above_average_price", "frequent_customers",
        "revenue_summary", "monthly_revenue", "monthly_growth", "revenue_by_country",
        "revenue_by_weekday", "revenue_by_hour", "cancellation_rate_by_country", "quarterly_revenue",
        "new_customers_by_month", "purchase_frequency", "top_customers_by_ltv", "order_gap_stats",
        "cohort_retention", "revenue_concentration", "rfm_values", "rfm_scores", "rfm_segments",
        "rfm_segment_summary",
    ]
    parts = []
    for name in names:
        const = f"{name.upper()}_SQL"
        module = next(m for m in (O, S, C, R) if hasattr(m, const))
        parts.append(f"SELECT '{name}' AS report, count(*) AS row_count FROM ({getattr(module, const)})")
    return "\nUNION ALL\n".join(parts)


RUN_REPORT_SUITE_SQL = _suite_sql()
