"""Sales reports, all derived from sales at invoice grain.

A sales line belongs to a non-cancelled invoice and has quantity > 0 and
unit_price > 0; guests and fee codes count.  Because every report starts from
one row per invoice, "distinct invoices" is a plain count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio, ratio_sql
from tillroll.functions.text import fold, month_label
from tillroll.operators.populations import sales_by_invoice
from tillroll.plans.common import country_names, share_of_total, top
from tillroll.schema import REPORT_MONEY, RetailTables


def _sum_money(col: str) -> F.Column:
    return F.sum(col).cast(REPORT_MONEY)


def revenue_summary(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else sales_by_invoice(t)
    return sales.agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.sum("units").alias("total_units_sold"),
        _sum_money("revenue").alias("gross_revenue"),
        F.sum("lines").alias("_lines"),
    ).select(
        "total_invoices",
        "total_customers",
        "total_units_sold",
        "gross_revenue",
        exact_ratio(F.col("gross_revenue"), F.col("_lines")).alias("avg_line_value"),
    )


def monthly_totals(sales: DataFrame) -> DataFrame:
    """Invoices and revenue per month of ``invoice_date``, over rows at invoice grain."""
    return sales.groupBy(month_label(F.col("invoice_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("invoices"), _sum_money("revenue").alias("revenue")
    )


def with_order_value(months: DataFrame) -> DataFrame:
    return months.withColumn("aov", exact_ratio(F.col("revenue"), F.col("invoices")))


def monthly_revenue(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else sales_by_invoice(t)
    return with_order_value(monthly_totals(sales)).orderBy("month")


def monthly_growth(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    """Percent change from the previous month that had sales; gaps are not filled.

    The window runs over one row per month, so its single partition stays small.
    """
    sales = sales if sales is not None else sales_by_invoice(t)
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return (
        monthly_totals(sales)
        .select("month", "revenue", prev.alias("prev_revenue"))
        .withColumn(
            "mom_growth_pct",
            exact_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"), multiplier=100),
        )
        .orderBy("month")
    )


def _by_country(sales: DataFrame, t: RetailTables, *keys) -> DataFrame:
    # Aggregate on the integer key first; names join the already small result.
    per_id = sales.groupBy(*keys, "country_id").agg(
        F.count(F.lit(1)).alias("invoices"), _sum_money("revenue").alias("revenue")
    )
    return (
        per_id.join(country_names(t), "country_id")
        .groupBy(*keys, "country")
        .agg(F.sum("invoices").alias("invoices"), _sum_money("revenue").alias("revenue"))
    )


def revenue_by_country(t: RetailTables, n: int = 15, sales: DataFrame | None = None) -> DataFrame:
    """Top countries by sales revenue; the share is over all countries, before the limit."""
    sales = sales if sales is not None else sales_by_invoice(t)
    per_country = _by_country(sales, t).withColumn("revenue_pct", share_of_total(F.col("revenue")))
    return top(per_country, n, F.col("revenue").desc(), F.col("country").asc()).select(
        "country", "invoices", "revenue", "revenue_pct"
    )


def revenue_by_weekday(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else sales_by_invoice(t)
    return (
        sales.groupBy(F.dayofweek("invoice_date").alias("dow_num"))
        .agg(
            F.min(F.date_format("invoice_date", "EEEE")).alias("day_of_week"),
            F.count(F.lit(1)).alias("invoices"),
            _sum_money("revenue").alias("revenue"),
        )
        .select("day_of_week", "dow_num", "invoices", "revenue")
        .orderBy("dow_num")
    )


def revenue_by_hour(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else sales_by_invoice(t)
    return (
        sales.groupBy(F.hour("invoice_date").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("invoices"), _sum_money("revenue").alias("revenue"))
        .orderBy("hour_of_day")
    )


def cancellation_rate_by_country(t: RetailTables, n: int = 15) -> DataFrame:
    """Cancelled share of all invoices per invoice country, ranked by invoice count."""
    per_id = t.invoices.groupBy("country_id").agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancelled"),
    )
    per_country = (
        per_id.join(country_names(t), "country_id")
        .groupBy("country")
        .agg(F.sum("total_invoices").alias("total_invoices"), F.sum("cancelled").alias("cancelled"))
        .withColumn(
            "cancel_rate_pct",
            exact_ratio(F.col("cancelled"), F.col("total_invoices"), multiplier=100),
        )
    )
    return top(per_country, n, F.col("total_invoices").desc(), F.col("country").asc())


def quarterly_revenue(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    sales = sales if sales is not None else sales_by_invoice(t)
    return (
        sales.groupBy(F.year("invoice_date").alias("yr"), F.quarter("invoice_date").alias("qtr"))
        .agg(_sum_money("revenue").alias("revenue"))
        .orderBy("yr", "qtr")
    )


def monthly_revenue_by_country(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    """Sales per month and invoice country, with the country's share of the month."""
    sales = sales if sales is not None else sales_by_invoice(t)
    month = month_label(F.col("invoice_date")).alias("month")
    per_cell = _by_country(sales.withColumn("month", month), t, "month")
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per_cell.select(
        "month",
        "country",
        "invoices",
        "revenue",
        exact_ratio(F.col("revenue"), month_total, multiplier=100).alias("month_pct"),
    ).orderBy(F.col("month").asc(), F.col("revenue").desc(), F.col("country").asc())


def product_return_summary(t: RetailTables) -> DataFrame:
    """Units sold, returned on live invoices and taken back by cancellations, per product."""
    lines = t.invoice_items.join(
        t.invoices.select("invoice_no", "is_cancelled"), "invoice_no"
    )
    q = F.col("quantity").cast("long")
    live = F.col("is_cancelled") == 0
    cancelled = F.col("is_cancelled") == 1
    # Sum per exact code with a hash aggregate, then fold case over distinct codes.
    per_code = lines.groupBy("stock_code").agg(
        F.coalesce(F.sum(F.when(live & (q > 0), q)), F.lit(0)).alias("sold_units"),
        F.coalesce(-F.sum(F.when(live & (q < 0), q)), F.lit(0)).alias("returned_units"),
        F.coalesce(-F.sum(F.when(cancelled & (q < 0), q)), F.lit(0)).alias("cancelled_units"),
    )
    per_product = per_code.groupBy(fold(F.col("stock_code")).alias("_code_key")).agg(
        F.min("stock_code").alias("stock_code"),
        F.sum("sold_units").alias("sold_units"),
        F.sum("returned_units").alias("returned_units"),
        F.sum("cancelled_units").alias("cancelled_units"),
    )
    return per_product.select(
        "stock_code",
        "sold_units",
        "returned_units",
        "cancelled_units",
        exact_ratio(F.col("returned_units"), F.col("sold_units"), multiplier=100).alias(
            "return_rate_pct"
        ),
    )


# Basket-size bands by number of sales lines: (label, fewest lines, most lines).
BASKET_BANDS = (
    ("1 line", 1, 1),
    ("2-5 lines", 2, 5),
    ("6-10 lines", 6, 10),
    ("11-20 lines", 11, 20),
    ("21-50 lines", 21, 50),
    ("51+ lines", 51, None),
)


def basket_size_distribution(t: RetailTables, bands=BASKET_BANDS, sales: DataFrame | None = None) -> DataFrame:
    """Sales invoices per band of line count, with the band's share and mean units and value.

    Shows whether revenue comes from many small baskets or a few large
    wholesale orders.  Bands without invoices are absent; ordered by band.
    """
    sales = sales if sales is not None else sales_by_invoice(t)
    label = position = None
    for i, (name, low, high) in enumerate(bands):
        hit = F.col("lines") >= low if high is None else F.col("lines").between(low, high)
        label = F.when(hit, name) if label is None else label.when(hit, name)
        position = F.when(hit, i) if position is None else position.when(hit, i)
    per_band = sales.groupBy(label.alias("band"), position.alias("_pos")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("units").alias("_units"),
        _sum_money("revenue").alias("revenue"),
    )
    return per_band.select(
        "band",
        "invoices",
        share_of_total(F.col("invoices")).alias("invoice_pct"),
        exact_ratio(F.col("_units"), F.col("invoices")).alias("avg_units"),
        exact_ratio(F.col("revenue"), F.col("invoices")).alias("avg_value"),
        "revenue",
        "_pos",
    ).orderBy("_pos").drop("_pos")


# Reference SQL (DuckDB) stating what each report returns, over views named
# after the tables.  The tests compare the Spark reports with these.
SALES_LINES_SQL = """(SELECT l.*, i.customer_id, i.country_id, i.invoice_date
    FROM invoice_items l JOIN invoices i ON l.invoice_no = i.invoice_no
    WHERE i.is_cancelled = 0 AND l.quantity > 0 AND l.unit_price > 0)"""

REVENUE_SUMMARY_SQL = f"""
SELECT count(DISTINCT invoice_no) AS total_invoices, count(DISTINCT customer_id) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS gross_revenue,
       {ratio_sql("sum(line_total)", "count(*)")} AS avg_line_value
FROM {SALES_LINES_SQL}
"""

MONTHLY_REVENUE_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue,
       {ratio_sql("sum(line_total)", "count(DISTINCT invoice_no)")} AS aov
FROM {SALES_LINES_SQL} GROUP BY 1 ORDER BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT strftime(invoice_date, '%Y-%m') AS month, CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
           FROM {SALES_LINES_SQL} GROUP BY 1),
p AS (SELECT month, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue FROM m)
SELECT month, revenue, prev_revenue,
       {ratio_sql("revenue - prev_revenue", "prev_revenue", multiplier=100)} AS mom_growth_pct
FROM p ORDER BY month
"""

REVENUE_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT c.name AS country, count(DISTINCT s.invoice_no) AS invoices,
                  CAST(sum(s.line_total) AS DECIMAL(20,2)) AS revenue
           FROM {SALES_LINES_SQL} s JOIN countries c ON s.country_id = c.country_id GROUP BY c.name)
SELECT country, invoices, revenue,
       {ratio_sql("revenue", "sum(revenue) OVER ()", multiplier=100)} AS revenue_pct
FROM c ORDER BY revenue DESC, country ASC LIMIT 15
"""

REVENUE_BY_WEEKDAY_SQL = f"""
SELECT dayname(invoice_date) AS day_of_week, CAST(dayofweek(invoice_date) + 1 AS INTEGER) AS dow_num,
       count(DISTINCT invoice_no) AS invoices, CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
FROM {SALES_LINES_SQL} GROUP BY 1, 2 ORDER BY 2
"""

REVENUE_BY_HOUR_SQL = f"""
SELECT CAST(hour(invoice_date) AS INTEGER) AS hour_of_day, count(DISTINCT invoice_no) AS invoices,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
FROM {SALES_LINES_SQL} GROUP BY 1 ORDER BY 1
"""

CANCELLATION_RATE_BY_COUNTRY_SQL = f"""
SELECT c.name AS country, count(*) AS total_invoices,
       count(*) FILTER (WHERE i.is_cancelled = 1) AS cancelled,
       {ratio_sql("count(*) FILTER (WHERE i.is_cancelled = 1)", "count(*)", multiplier=100)} AS cancel_rate_pct
FROM invoices i JOIN countries c ON i.country_id = c.country_id
GROUP BY c.name ORDER BY total_invoices DESC, country ASC LIMIT 15
"""

QUARTERLY_REVENUE_SQL = f"""
SELECT CAST(year(invoice_date) AS INTEGER) AS yr, CAST(quarter(invoice_date) AS INTEGER) AS qtr,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
FROM {SALES_LINES_SQL} GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_BY_INVOICE_SQL = f"""
SELECT invoice_no, any_value(customer_id) AS customer_id, any_value(country_id) AS country_id,
       any_value(invoice_date) AS invoice_date, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS revenue
FROM {SALES_LINES_SQL} GROUP BY invoice_no
"""

MONTHLY_REVENUE_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT strftime(s.invoice_date, '%Y-%m') AS month, c.name AS country,
                  count(DISTINCT s.invoice_no) AS invoices, CAST(sum(s.line_total) AS DECIMAL(20,2)) AS revenue
           FROM {SALES_LINES_SQL} s JOIN countries c ON s.country_id = c.country_id GROUP BY 1, 2)
SELECT month, country, invoices, revenue,
       {ratio_sql("revenue", "sum(revenue) OVER (PARTITION BY month)", multiplier=100)} AS month_pct
FROM c ORDER BY month ASC, revenue DESC, country ASC
"""

PRODUCT_RETURN_SUMMARY_SQL = f"""
WITH p AS (
  SELECT min(l.stock_code) AS stock_code,
         CAST(coalesce(sum(l.quantity) FILTER (WHERE i.is_cancelled = 0 AND l.quantity > 0), 0) AS BIGINT) AS sold_units,
         CAST(coalesce(-sum(l.quantity) FILTER (WHERE i.is_cancelled = 0 AND l.quantity < 0), 0) AS BIGINT) AS returned_units,
         CAST(coalesce(-sum(l.quantity) FILTER (WHERE i.is_cancelled = 1 AND l.quantity < 0), 0) AS BIGINT) AS cancelled_units
  FROM invoice_items l JOIN invoices i ON l.invoice_no = i.invoice_no
  GROUP BY upper(l.stock_code))
SELECT stock_code, sold_units, returned_units, cancelled_units,
       {ratio_sql("returned_units", "sold_units", multiplier=100)} AS return_rate_pct
FROM p
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH inv AS (SELECT invoice_no, count(*) AS lines, sum(quantity) AS units, sum(line_total) AS revenue
             FROM {SALES_LINES_SQL} GROUP BY invoice_no),
b AS (SELECT CASE WHEN lines = 1 THEN '1 line' WHEN lines <= 5 THEN '2-5 lines' WHEN lines <= 10 THEN '6-10 lines'
                  WHEN lines <= 20 THEN '11-20 lines' WHEN lines <= 50 THEN '21-50 lines' ELSE '51+ lines' END AS band,
             min(lines) AS lo, count(*) AS invoices, sum(units) AS units, CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
      FROM inv GROUP BY 1)
SELECT band, invoices, {ratio_sql("invoices", "sum(invoices) OVER ()", multiplier=100)} AS invoice_pct,
       {ratio_sql("units", "invoices")} AS avg_units, {ratio_sql("revenue", "invoices")} AS avg_value, revenue
FROM b ORDER BY lo
"""
