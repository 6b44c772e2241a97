"""The row populations the reports filter to.

They are not interchangeable: some reports count every invoice header, some
only non-cancelled ones, some only lines with a positive quantity and price.

* live invoices: headers with is_cancelled = 0, with or without lines.
* sales lines: lines of live invoices with quantity > 0 and unit_price > 0.
* goods lines: lines of live invoices with quantity > 0 whose code is a real
  product (is_product = 1, codes compared ignoring case); any price.
* priced lines: lines with unit_price > 0 whose code is a real product;
  cancellations, returns and lines without an invoice included.

The last two meet the products only after their lines are combined per code
(``only_real_products``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.schema import REPORT_MONEY, RetailTables


def live_invoices(t: RetailTables) -> DataFrame:
    return t.invoices.where(F.col("is_cancelled") == 0)


def live_registered_invoices(t: RetailTables) -> DataFrame:
    return live_invoices(t).where(F.col("customer_id").isNotNull())


def real_product_codes(t: RetailTables) -> DataFrame:
    """Folded codes of real products, one row each."""
    return (
        t.products.where(F.col("is_product") == 1)
        .select(fold(F.col("stock_code")).alias("_code_key"))
        .distinct()
    )


def only_real_products(lines: DataFrame, t: RetailTables) -> DataFrame:
    """Lines whose code matches a real product ignoring case (a semi join, never duplicating)."""
    keyed = lines.withColumn("_code_key", fold(F.col("stock_code")))
    return keyed.join(real_product_codes(t), "_code_key", "left_semi").drop("_code_key")


def sales_lines(t: RetailTables) -> DataFrame:
    """Sales lines with the header of their live invoice."""
    lines = t.invoice_items.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
    headers = live_invoices(t).select("invoice_no", "customer_id", "country_id", "invoice_date")
    return lines.join(headers, "invoice_no")


def live_lines(t: RetailTables) -> DataFrame:
    """Lines of live invoices with quantity > 0, whatever their code or price."""
    lines = t.invoice_items.where(F.col("quantity") > 0)
    return lines.join(live_invoices(t).select("invoice_no"), "invoice_no", "left_semi")


def sales_sums(items: DataFrame) -> DataFrame:
    """Lines, units and revenue per invoice number, over lines with a positive quantity and price."""
    return (
        items.where((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .groupBy("invoice_no")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("quantity").cast("long")).alias("units"),
            F.sum("line_total").cast(REPORT_MONEY).alias("revenue"),
        )
    )


def sales_by_invoice(t: RetailTables, sums: DataFrame | None = None) -> DataFrame:
    """Sales at invoice grain: one row per live invoice with at least one sales line.

    Lines are summed per invoice before the join, so the shuffle carries one
    partial row per invoice and map task rather than every line, and a very
    large invoice is combined map-side.  Every revenue report starts here.
    ``sums`` are the ``sales_sums`` of all lines, where they are stored already.
    """
    headers = live_invoices(t).select("invoice_no", "customer_id", "country_id", "invoice_date")
    return headers.join(sales_sums(t.invoice_items) if sums is None else sums, "invoice_no").select(
        "invoice_no", "customer_id", "country_id", "invoice_date", "lines", "units", "revenue"
    )


def lines_by_invoice(t: RetailTables) -> DataFrame:
    """Every line summed per invoice number, no filter: line count and net total."""
    return t.invoice_items.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_total").cast(REPORT_MONEY).alias("net_total"),
    )
