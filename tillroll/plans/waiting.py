"""How soon customers order again, with customers who may still return counted fairly."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import populations as P
from tillroll.schema import RetailTables


def time_to_next_order(t: RetailTables) -> DataFrame:
    """Share of waits that end within a number of days, one row per length at which a wait ended.

    A wait runs from one order day of a customer to the next; the last one stays
    open until the latest invoice of all.  An open wait counts as long as it lasts
    and is then left out, neither as a return nor as a loss (the Kaplan-Meier estimate).
    """
    latest = t.invoices.agg(F.to_date(F.max("invoice_date"))).scalar()
    days = P.live_registered_invoices(t).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = days.select("day", following.alias("next")).groupBy(F.datediff(F.coalesce("next", latest), "day").alias("days")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned")
    )
    # One row per length from here on, so these windows never hold more rows than the calendar has days.
    at_least = F.sum("waits").over(Window.orderBy(F.desc("days")))
    ended = waits.withColumn("waiting", at_least).where("returned > 0")
    still_open = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.orderBy("days"))
    return ended.select("days", "waiting", "returned", (100 * (1 - still_open)).alias("returned_pct"))


# Reference SQL (DuckDB) over views named after the tables.
TIME_TO_NEXT_ORDER_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM invoices
           WHERE is_cancelled = 0 AND customer_id IS NOT NULL),
n AS (SELECT day, lead(day) OVER (PARTITION BY customer_id ORDER BY day) AS next FROM d),
w AS (SELECT date_diff('day', day, coalesce(next, (SELECT CAST(max(invoice_date) AS DATE) FROM invoices))) AS days,
             next IS NOT NULL AS ended FROM n),
r AS (SELECT CAST(a.days AS INTEGER) AS days, (SELECT count(*) FROM w WHERE w.days >= a.days) AS waiting, a.returned
      FROM (SELECT days, count(*) AS returned FROM w WHERE ended GROUP BY days) a)
SELECT days, waiting, returned,
       100 * (1 - (SELECT product(1 - s.returned / s.waiting) FROM r s WHERE s.days <= r.days)) AS returned_pct
FROM r
"""
