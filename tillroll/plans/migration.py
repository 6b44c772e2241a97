"""Movement of customers between RFM segments from one quarter-end to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import populations as P
from tillroll.operators.ranking import tile_within
from tillroll.plans.rfm import RFM_SEGMENT_CASE_SQL, SEGMENT_RULES, segment_label
from tillroll.schema import REPORT_MONEY, RetailTables


def quarter_end(day: Column) -> Column:
    """Last day of the calendar quarter that holds ``day``."""
    return F.last_day(F.make_date(F.year(day), F.quarter(day) * 3, F.lit(1)))


def quarter_end_values(t: RetailTables) -> DataFrame:
    """RFM values of every customer at each quarter-end since its first sale.

    Sales are summed per customer and quarter.  A running total then gives the
    values at the end of that quarter, and they hold until the customer's next
    quarter with sales, so rows are made once and never joined by range.
    ``next_sale`` is the end of that next quarter, null if there is none yet.
    """
    day = F.to_date("invoice_date")
    quarters = (
        P.sales_by_invoice(t)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", quarter_end(day).alias("_from"))
        .agg(F.max(day).alias("_last"), F.count(F.lit(1)).alias("_orders"), F.sum("revenue").alias("_revenue"))
    )
    latest = quarters.agg(F.max("_from")).scalar()
    history = Window.partitionBy("customer_id").orderBy("_from")
    following = F.lead("_from").over(history)
    totals = quarters.select(
        "customer_id",
        "_from",
        following.alias("next_sale"),
        F.coalesce(F.last_day(F.add_months(following, -3)), latest).alias("_until"),
        "_last",
        F.sum("_orders").over(history).alias("frequency"),
        F.sum("_revenue").over(history).cast(REPORT_MONEY).alias("monetary"),
    )
    months = F.sequence(F.trunc("_from", "month"), F.trunc("_until", "month"), F.expr("INTERVAL 3 MONTHS"))
    at_ends = totals.withColumn("_month", F.explode(months)).withColumn("quarter_end", F.last_day("_month"))
    recency = F.datediff(F.date_add("quarter_end", 1), F.col("_last"))
    return at_ends.select("quarter_end", "customer_id", recency.alias("recency"), "frequency", "monetary", "next_sale")


def quarter_end_segments(t: RetailTables, rules=SEGMENT_RULES) -> DataFrame:
    """(quarter_end, customer_id, segment), with quintiles formed anew at each quarter-end."""
    cid = F.col("customer_id").asc()
    scored = tile_within(quarter_end_values(t), "quarter_end", [F.col("recency").desc(), cid], 5, "r_score")
    scored = tile_within(scored, "quarter_end", [F.col("frequency").asc(), cid], 5, "f_score")
    scored = tile_within(scored, "quarter_end", [F.col("monetary").asc(), cid], 5, "m_score")
    return scored.select("quarter_end", "customer_id", segment_label(rules).alias("segment"))


def customer_value_migration(t: RetailTables, rules=SEGMENT_RULES) -> DataFrame:
    """Customers per quarter-end and pair of segments: the one before and the one at that date.

    Customers scored for the first time have no segment before and are left out.
    """
    before = F.lag("segment").over(Window.partitionBy("customer_id").orderBy("quarter_end"))
    moves = quarter_end_segments(t, rules).withColumn("from_segment", before)
    return (
        moves.where(F.col("from_segment").isNotNull())
        .groupBy("quarter_end", "from_segment", F.col("segment").alias("to_segment"))
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy("quarter_end", "from_segment", "to_segment")
    )


# Reference SQL (DuckDB) over views named after the tables.
CUSTOMER_VALUE_MIGRATION_SQL = f"""
WITH s AS (
  SELECT i.customer_id, i.invoice_no, i.invoice_date, l.line_total
  FROM invoice_items l JOIN invoices i ON l.invoice_no = i.invoice_no
  WHERE i.is_cancelled = 0 AND l.quantity > 0 AND l.unit_price > 0 AND i.customer_id IS NOT NULL),
starts AS (
  SELECT unnest(generate_series(date_trunc('quarter', min(invoice_date)), date_trunc('quarter', max(invoice_date)),
                                INTERVAL 3 MONTH)) AS q FROM s),
ends AS (SELECT CAST(q + INTERVAL 3 MONTH AS DATE) AS as_of FROM starts),
v AS (
  SELECT as_of, customer_id, date_diff('day', CAST(max(invoice_date) AS DATE), as_of) AS recency,
         count(DISTINCT invoice_no) AS frequency, sum(line_total) AS monetary
  FROM s JOIN ends ON s.invoice_date < ends.as_of GROUP BY as_of, customer_id),
scored AS (
  SELECT *, ntile(5) OVER (PARTITION BY as_of ORDER BY recency DESC, customer_id) AS r_score,
         ntile(5) OVER (PARTITION BY as_of ORDER BY frequency, customer_id) AS f_score,
         ntile(5) OVER (PARTITION BY as_of ORDER BY monetary, customer_id) AS m_score FROM v),
labelled AS (SELECT as_of, customer_id, {RFM_SEGMENT_CASE_SQL} AS segment FROM scored)
SELECT CAST(b.as_of - INTERVAL 1 DAY AS DATE) AS quarter_end, a.segment AS from_segment, b.segment AS to_segment,
       count(*) AS customers
FROM labelled a JOIN labelled b ON a.customer_id = b.customer_id AND b.as_of = a.as_of + INTERVAL 3 MONTH
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""
