"""Streaming jobs built on the feed: a running monthly report and incremental RFM segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.clean import cancellation_flag, standardize_raw, valid_lines
from tillroll.operators.populations import sales_by_invoice, sales_sums
from tillroll.plans.load import copy_warehouse, merge_into_warehouse
from tillroll.plans.rfm import rfm_segments
from tillroll.plans.sales import monthly_totals, with_order_value
from tillroll.schema import REPORT_MONEY, read_tables, table_path
from tillroll.session import staged
from tillroll.streaming.feed import raw_stream, state, stream_retail_feed


def _touched_months(spark: SparkSession, target: str, touched: DataFrame, last: int) -> DataFrame:
    """Monthly totals of the ``touched`` invoices alone, as of batch ``last``."""
    headers = state(spark, target, "headers", last, touched)
    live = headers.where(cancellation_flag(F.col("invoice_no")) == 0)
    return monthly_totals(live.join(state(spark, target, "sales", last, touched), "invoice_no"))


def update_monthly_revenue(spark: SparkSession, target: str, batch_id: int) -> None:
    """Move the monthly totals on by one batch and rewrite ``target/monthly_revenue``.

    Only the invoices that the batch touches are counted again, as they are now
    and as they were before; the difference is added to the totals so far.
    """
    months = f"{target}/_state/months"
    touched = spark.read.parquet(f"{target}/_state/headers/batch={batch_id:09d}").select("invoice_no")
    totals = _touched_months(spark, target, touched, batch_id)
    if batch_id > 0:
        before = _touched_months(spark, target, touched, batch_id - 1)
        totals = totals.unionByName(spark.read.parquet(f"{months}/batch={batch_id - 1:09d}")).unionByName(
            before.select("month", (-F.col("invoices")).alias("invoices"), (-F.col("revenue")).alias("revenue"))
        )
    totals = totals.groupBy("month").agg(F.sum("invoices").alias("invoices"), F.sum("revenue").cast(REPORT_MONEY).alias("revenue"))
    path = f"{months}/batch={batch_id:09d}"
    totals.where("invoices > 0").write.mode("overwrite").parquet(path)
    with_order_value(spark.read.parquet(path)).write.mode("overwrite").parquet(f"{target}/monthly_revenue")


def streaming_monthly_revenue(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int | None = 1
):
    """Stream the export into ``target`` and keep ``target/monthly_revenue`` current after every batch.

    Late lines are never dropped: an invoice's month follows its earliest
    line, so a late line can move an invoice to an earlier month.
    """
    return stream_retail_feed(spark, source, target, checkpoint, files_per_batch, update_monthly_revenue)


def _add_sales(spark: SparkSession, warehouse: str, partition: str) -> None:
    """Store the sales per invoice of one partition of invoice_items, whose lines then need no second reading."""
    items = spark.read.parquet(f"{table_path(warehouse, 'invoice_items')}/batch={partition}")
    sales_sums(items).write.mode("overwrite").parquet(f"{warehouse}/_state/sales/batch={partition}")


def _stored_sales(spark: SparkSession, warehouse: str) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("lines", "units", "revenue")]
    return spark.read.parquet(f"{warehouse}/_state/sales").groupBy("invoice_no").agg(*sums)


def rfm_incremental_refresh(
    spark: SparkSession, source: str, warehouse: str, checkpoint: str, files_per_batch: int | None = 1
):
    """Merge each micro-batch of the export into ``warehouse`` and rewrite its RFM segments.

    Each batch is merged as the incremental load does (stored keyed rows win,
    lines appended to the batch's own partition of invoice_items); then
    ``warehouse/rfm_segments`` is recomputed, since quintiles are global and
    any customer's score can move when others buy.  It follows from the headers
    and the stored sales per invoice, so earlier lines are not summed again.
    ``prepare_refresh_warehouse`` must have made ``warehouse``.
    """
    spark.read.parquet(f"{warehouse}/_state/sales/batch=stored")  # fails here rather than leave out the stored sales
    output = f"{warehouse}/rfm_segments"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = f"b{batch_id:09d}"
        with staged(valid_lines(standardize_raw(batch)), "batch-lines") as valid:
            merge_into_warehouse(spark, valid, warehouse, items_partition=tag)
        _add_sales(spark, warehouse, tag)
        stored = read_tables(spark, warehouse)
        rfm_segments(stored, sales=sales_by_invoice(stored, _stored_sales(spark, warehouse))).write.mode("overwrite").parquet(output)

    return (
        raw_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def prepare_refresh_warehouse(spark: SparkSession, stored_root: str, warehouse: str) -> None:
    """Copy a stored warehouse to ``warehouse`` in the layout the refresh job appends to."""
    copy_warehouse(spark, stored_root, warehouse, items_partition="stored")
    _add_sales(spark, warehouse, "stored")


# Reference SQL (DuckDB) over a view raw_lines: the monthly sales report on the
# tables a batch load builds, which the running report must end equal to.
def _monthly_sql() -> str:
    from tillroll.functions.exact import ratio_sql
    from tillroll.operators.normalize import BUILD_INVOICE_ITEMS_SQL, BUILD_INVOICES_SQL

    return f"""
WITH i AS ({BUILD_INVOICES_SQL}), l AS ({BUILD_INVOICE_ITEMS_SQL}),
s AS (SELECT l.invoice_no, l.line_total, i.invoice_date FROM l JOIN i ON l.invoice_no = i.invoice_no
      WHERE i.is_cancelled = 0 AND l.quantity > 0 AND l.unit_price > 0)
SELECT strftime(invoice_date, '%Y-%m') AS month, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue,
       {ratio_sql("sum(line_total)", "count(DISTINCT invoice_no)")} AS aov
FROM s GROUP BY 1 ORDER BY 1
"""


STREAMING_MONTHLY_REVENUE_SQL = _monthly_sql()
