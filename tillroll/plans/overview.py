"""Basic reports: table sizes, time span, cancellations, guests, top countries and products."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio, ratio_sql
from tillroll.functions.text import fold, month_label
from tillroll.operators import populations as P
from tillroll.plans.common import country_names, share_of_total, top
from tillroll.schema import REPORT_MONEY, TABLE_NAMES, RetailTables


def table_row_counts(t: RetailTables) -> DataFrame:
    """Row count of each of the five tables, repeats and nulls included."""
    tables = t.as_dict()
    counts = [
        tables[name].agg(F.count(F.lit(1)).alias("cnt")).select(F.lit(name).alias("tbl"), "cnt")
        for name in TABLE_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def date_range(t: RetailTables) -> DataFrame:
    """Earliest and latest invoice time and the calendar days between them."""
    return t.invoices.agg(
        F.min("invoice_date").alias("first_order"),
        F.max("invoice_date").alias("last_order"),
    ).select(
        "first_order",
        "last_order",
        F.datediff(F.to_date("last_order"), F.to_date("first_order")).alias("days_span"),
    )


def cancellation_share(t: RetailTables) -> DataFrame:
    counts = t.invoices.groupBy("is_cancelled").agg(F.count(F.lit(1)).alias("invoice_count"))
    return counts.select("is_cancelled", "invoice_count", share_of_total(F.col("invoice_count")).alias("pct"))


def guest_share(t: RetailTables) -> DataFrame:
    kind = F.when(F.col("customer_id").isNull(), "Guest").otherwise("Registered")
    counts = t.invoices.groupBy(kind.alias("customer_type")).agg(
        F.count(F.lit(1)).alias("invoice_count")
    )
    return counts.select("customer_type", "invoice_count", share_of_total(F.col("invoice_count")).alias("pct"))


def top_countries_by_invoices(t: RetailTables, n: int = 10) -> DataFrame:
    per_id = P.live_invoices(t).groupBy("country_id").agg(F.count(F.lit(1)).alias("invoice_count"))
    per_name = (
        per_id.join(country_names(t), "country_id")
        .groupBy("country")
        .agg(F.sum("invoice_count").alias("invoice_count"))
    )
    return top(per_name, n, F.col("invoice_count").desc(), F.col("country").asc())


def product_groups(lines: DataFrame, t: RetailTables, **sums) -> DataFrame:
    """Sum columns of real products per stock code and description ignoring case; show the smallest spellings.

    Lines are first summed per exact (code, description) with a hash
    aggregate.  Products, case folding and the smallest spelling (a string
    minimum, which Spark aggregates by sorting) then only meet distinct
    spellings, so a best-selling code is not a hot join key.
    """
    exact = lines.groupBy("stock_code", "description").agg(
        *[F.sum(col).alias(name) for name, col in sums.items()]
    )
    return P.only_real_products(exact, t).groupBy(
        fold(F.col("stock_code")).alias("_code_key"), fold(F.col("description")).alias("_desc_key")
    ).agg(
        F.min("stock_code").alias("stock_code"),
        F.min("description").alias("description"),
        *[F.sum(name).alias(name) for name in sums],
    )


def goods_totals(t: RetailTables) -> DataFrame:
    totals = product_groups(
        P.live_lines(t), t, total_qty=F.col("quantity").cast("long"), total_revenue=F.col("line_total")
    )
    return totals.withColumn("total_revenue", F.col("total_revenue").cast(REPORT_MONEY))


def _product_order(first):
    return [first.desc(), F.col("_code_key").asc_nulls_last(), F.col("_desc_key").asc_nulls_last()]


def top_products_by_quantity(t: RetailTables, n: int = 10) -> DataFrame:
    ranked = top(goods_totals(t), n, *_product_order(F.col("total_qty")))
    return ranked.select("stock_code", "description", "total_qty", "total_revenue")


def top_products_by_revenue(t: RetailTables, n: int = 10) -> DataFrame:
    ranked = top(goods_totals(t), n, *_product_order(F.col("total_revenue")))
    return ranked.select("stock_code", "description", "total_revenue", "total_qty")


def monthly_order_trend(t: RetailTables) -> DataFrame:
    return (
        P.live_invoices(t)
        .groupBy(month_label(F.col("invoice_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
        .orderBy("month")
    )


def products_above_average_price(t: RetailTables, n: int = 20) -> DataFrame:
    """Real products whose rounded mean price beats the mean of every positive price."""
    groups = product_groups(
        t.invoice_items.where(F.col("unit_price") > 0), t, _price_sum=F.col("unit_price"), _lines=F.lit(1).cast("long")
    ).withColumn("avg_price", exact_ratio(F.col("_price_sum"), F.col("_lines")))
    positive = t.invoice_items.where(F.col("unit_price") > 0)
    # One uncorrelated scalar subquery; avg > S / C is tested as avg * C > S to stay exact.
    overall = positive.agg(F.struct(F.sum("unit_price").alias("s"), F.count(F.lit(1)).alias("c"))).scalar()
    above = groups.where(F.col("avg_price") * overall["c"] > overall["s"])
    ranked = top(above, n, *_product_order(F.col("avg_price")))
    return ranked.select("stock_code", "description", "avg_price")


def frequent_customers(t: RetailTables, more_than: int = 20) -> DataFrame:
    """Registered customers with more than ``more_than`` live invoices that have lines."""
    headers = P.live_registered_invoices(t).select("invoice_no", "customer_id")
    per_invoice = headers.join(P.lines_by_invoice(t), "invoice_no")
    per_customer = per_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("net_total").cast(REPORT_MONEY).alias("total_spent"),
    )
    return per_customer.where(F.col("order_count") > more_than).orderBy(
        F.col("order_count").desc(), F.col("customer_id").asc()
    )


# Reference SQL (DuckDB) stating what each report returns, over views named
# after the tables.  The tests compare the Spark reports with these.
_LIVE = "(SELECT * FROM invoices WHERE is_cancelled = 0)"
_REAL = "(SELECT DISTINCT upper(stock_code) AS k FROM products WHERE is_product = 1)"
_GOODS = f"""(SELECT i.* FROM invoice_items i
    WHERE i.quantity > 0 AND i.invoice_no IN (SELECT invoice_no FROM {_LIVE})
      AND upper(i.stock_code) IN (SELECT k FROM {_REAL}))"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'countries' AS tbl, count(*) AS cnt FROM countries
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'invoice_items', count(*) FROM invoice_items
"""

DATE_RANGE_SQL = """
SELECT min(invoice_date) AS first_order, max(invoice_date) AS last_order,
       CAST(date_diff('day', CAST(min(invoice_date) AS DATE), CAST(max(invoice_date) AS DATE)) AS INTEGER) AS days_span
FROM invoices
"""

CANCELLATION_SHARE_SQL = f"""
SELECT is_cancelled, invoice_count,
       {ratio_sql("invoice_count", "sum(invoice_count) OVER ()", multiplier=100)} AS pct
FROM (SELECT is_cancelled, count(*) AS invoice_count FROM invoices GROUP BY is_cancelled)
"""

GUEST_SHARE_SQL = f"""
SELECT customer_type, invoice_count,
       {ratio_sql("invoice_count", "sum(invoice_count) OVER ()", multiplier=100)} AS pct
FROM (SELECT CASE WHEN customer_id IS NULL THEN 'Guest' ELSE 'Registered' END AS customer_type,
             count(*) AS invoice_count
      FROM invoices GROUP BY 1)
"""

TOP_COUNTRIES_BY_INVOICES_SQL = f"""
SELECT c.name AS country, count(*) AS invoice_count
FROM {_LIVE} i JOIN countries c ON i.country_id = c.country_id
GROUP BY c.name ORDER BY invoice_count DESC, country ASC LIMIT 10
"""

_GOODS_GROUPS = f"""(SELECT upper(stock_code) AS ck, upper(description) AS dk,
        min(stock_code) AS stock_code, min(description) AS description,
        CAST(sum(quantity) AS BIGINT) AS total_qty, CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue
    FROM {_GOODS} GROUP BY 1, 2)"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT stock_code, description, total_qty, total_revenue FROM {_GOODS_GROUPS}
ORDER BY total_qty DESC, ck ASC NULLS LAST, dk ASC NULLS LAST LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT stock_code, description, total_revenue, total_qty FROM {_GOODS_GROUPS}
ORDER BY total_revenue DESC, ck ASC NULLS LAST, dk ASC NULLS LAST LIMIT 10
"""

MONTHLY_ORDER_TREND_SQL = f"""
SELECT strftime(invoice_date, '%Y-%m') AS month, count(*) AS invoice_count,
       count(DISTINCT customer_id) AS active_customers
FROM {_LIVE} GROUP BY 1 ORDER BY 1
"""

PRODUCTS_ABOVE_AVERAGE_PRICE_SQL = f"""
WITH g AS (
  SELECT upper(stock_code) AS ck, upper(description) AS dk, min(stock_code) AS stock_code,
         min(description) AS description, {ratio_sql("sum(unit_price)", "count(*)")} AS avg_price
  FROM invoice_items WHERE unit_price > 0 AND upper(stock_code) IN (SELECT k FROM {_REAL})
  GROUP BY 1, 2),
t AS (SELECT sum(unit_price) AS s, count(*) AS n FROM invoice_items WHERE unit_price > 0)
SELECT stock_code, description, avg_price FROM g, t WHERE avg_price * t.n > t.s
ORDER BY avg_price DESC, ck ASC NULLS LAST, dk ASC NULLS LAST LIMIT 20
"""

FREQUENT_CUSTOMERS_SQL = f"""
SELECT i.customer_id, count(DISTINCT i.invoice_no) AS order_count,
       CAST(sum(l.line_total) AS DECIMAL(20,2)) AS total_spent
FROM {_LIVE} i JOIN invoice_items l ON i.invoice_no = l.invoice_no
WHERE i.customer_id IS NOT NULL
GROUP BY i.customer_id HAVING count(DISTINCT i.invoice_no) > 20
ORDER BY order_count DESC, customer_id ASC
"""
