"""Why sales revenue changed from one quarter to the next, by kinds of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import populations as P
from tillroll.schema import REPORT_MONEY, RetailTables


def customer_revenue_bridge(t: RetailTables) -> DataFrame:
    """Change of revenue against the quarter before, per quarter and cause.

    Customers are new, returned, lost, grown, shrunk or equal.  Sales to guests
    are a cause of their own, without a number of customers.  All causes of a
    quarter add up to its change.
    """
    quarter = (F.year("invoice_date") * 4 + F.quarter("invoice_date") - 1).alias("quarter")
    sales = P.sales_by_invoice(t).groupBy("customer_id", quarter).agg(F.sum("revenue").alias("revenue"))
    last = sales.agg(F.max("quarter")).scalar()
    # Each quarter's sales count for it, and against the next one.
    first = F.min("quarter").over(Window.partitionBy("customer_id"))
    sides = F.array(
        F.struct(F.col("quarter").alias("quarter"), F.col("revenue").alias("now"), F.lit(None).cast(REPORT_MONEY).alias("before")),
        F.struct((F.col("quarter") + 1).alias("quarter"), F.lit(None).cast(REPORT_MONEY).alias("now"), F.col("revenue").alias("before")),
    )
    registered = sales.where("customer_id is not null").withColumn("first", first)
    guests = sales.where("customer_id is null").withColumn("first", F.lit(None).cast("int"))
    compared = (
        registered.union(guests).select("customer_id", "first", F.inline(sides))
        .where(F.col("quarter") <= last)
        .groupBy("customer_id", "first", "quarter")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cause = (
        F.when(F.col("customer_id").isNull(), "guests")
        .when(F.col("quarter") == F.col("first"), "new")
        .when(F.col("before").isNull(), "returned")
        .when(F.col("now").isNull(), "lost")
        .when(F.col("now") > F.col("before"), "grown")
        .when(F.col("now") < F.col("before"), "shrunk")
        .otherwise("equal")
    )
    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    customers = F.count("customer_id")
    return compared.groupBy("quarter", cause.alias("cause")).agg(
        F.when(customers > 0, customers).alias("customers"), F.sum(change).cast(REPORT_MONEY).alias("change")
    ).select(F.floor(F.col("quarter") / 4).cast("int").alias("yr"), (F.col("quarter") % 4 + 1).cast("int").alias("qtr"), "cause", "customers", "change")


# Reference SQL (DuckDB) over views named after the tables.
CUSTOMER_REVENUE_BRIDGE_SQL = """
WITH s AS (SELECT i.customer_id, year(i.invoice_date) * 4 + quarter(i.invoice_date) - 1 AS q, sum(l.line_total) AS v
           FROM invoices i JOIN invoice_items l ON i.invoice_no = l.invoice_no
           WHERE i.is_cancelled = 0 AND l.quantity > 0 AND l.unit_price > 0 GROUP BY 1, 2),
qs AS (SELECT unnest(generate_series(min(q), max(q))) AS q FROM s),
ids AS (SELECT customer_id, min(q) AS f FROM s GROUP BY 1),
g AS (SELECT qs.q, ids.customer_id, ids.f, a.v AS now, b.v AS before
      FROM qs CROSS JOIN ids
      LEFT JOIN s a ON a.q = qs.q AND a.customer_id IS NOT DISTINCT FROM ids.customer_id
      LEFT JOIN s b ON b.q = qs.q - 1 AND b.customer_id IS NOT DISTINCT FROM ids.customer_id
      WHERE a.v IS NOT NULL OR b.v IS NOT NULL),
c AS (SELECT *, CASE WHEN customer_id IS NULL THEN 'guests' WHEN now IS NULL THEN 'lost' WHEN f = q THEN 'new'
                     WHEN before IS NULL THEN 'returned' WHEN now > before THEN 'grown' WHEN now < before THEN 'shrunk'
                     ELSE 'equal' END AS cause FROM g)
SELECT CAST(q // 4 AS INTEGER) AS yr, CAST(q % 4 + 1 AS INTEGER) AS qtr, cause,
       CASE WHEN cause <> 'guests' THEN count(*) END AS customers,
       CAST(sum(coalesce(now, 0) - coalesce(before, 0)) AS DECIMAL(20,2)) AS change
FROM c GROUP BY q, cause
"""
