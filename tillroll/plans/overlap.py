"""How many registered customers bought in both of two periods, from small stored daily summaries.

A day's summary is a theta sketch of its customers: a bounded sample of their
hashes.  Summaries of any days combine without the invoices, and two of them tell
how many customers they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import month_label
from tillroll.operators import populations as P
from tillroll.schema import RetailTables

LOG_HASHES = 18  # a summary holds at most 2 ** 18 hashes, 2 MB; smaller groups are counted exactly


def daily_customer_summaries(t: RetailTables, log_hashes: int = LOG_HASHES) -> DataFrame:
    """(day, customers): a mergeable summary of the registered customers with live invoices on that day."""
    days = P.live_registered_invoices(t).groupBy(F.to_date("invoice_date").alias("day"))
    return days.agg(F.theta_sketch_agg("customer_id", log_hashes).alias("customers"))


def period_summaries(summaries: DataFrame, period, log_hashes: int = LOG_HASHES) -> DataFrame:
    """(period, customers): the summaries of all days with the same value of ``period``, combined."""
    return summaries.groupBy(period.alias("period")).agg(F.theta_union_agg("customers", log_hashes).alias("customers"))


def overlaps(periods: DataFrame, log_hashes: int = LOG_HASHES) -> DataFrame:
    """``period_a``, ``period_b``, ``in_both`` and ``in_either`` for every two of the given periods, the earlier first.

    The estimates of ``in_either`` are off by about 0.2 %, those of ``in_both`` by
    0.2 % divided by the root of the share that the two periods have in common.
    """
    a, b = (periods.select(F.col("period").alias(f"period_{x}"), F.col("customers").alias(f"_{x}")) for x in "ab")
    pairs = a.join(b, F.col("period_a") < F.col("period_b"))
    return pairs.select(
        "period_a",
        "period_b",
        F.theta_sketch_estimate(F.theta_intersection("_a", "_b")).cast("double").alias("in_both"),
        F.theta_sketch_estimate(F.theta_union("_a", "_b", log_hashes)).cast("double").alias("in_either"),
    )


def customer_overlap(summaries: DataFrame) -> DataFrame:
    """Customers who bought in both, and in either, of any two calendar months."""
    months = period_summaries(summaries, month_label(F.col("day")))
    return overlaps(months).withColumnsRenamed({"period_a": "month_a", "period_b": "month_b"})


# Reference SQL (DuckDB) over a view named after the table: exact numbers.
CUSTOMER_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT strftime(invoice_date, '%Y-%m') AS month, customer_id FROM invoices
           WHERE is_cancelled = 0 AND customer_id IS NOT NULL),
n AS (SELECT month, count(*) AS n FROM m GROUP BY 1),
b AS (SELECT x.month AS month_a, y.month AS month_b, count(*) AS n FROM m x JOIN m y USING (customer_id) GROUP BY ALL)
SELECT p.month AS month_a, q.month AS month_b, CAST(coalesce(b.n, 0) AS DOUBLE) AS in_both,
       CAST(p.n + q.n - coalesce(b.n, 0) AS DOUBLE) AS in_either
FROM n p JOIN n q ON p.month < q.month LEFT JOIN b ON b.month_a = p.month AND b.month_b = q.month
"""
