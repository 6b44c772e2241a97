"""The home country of each customer over time.

A customer's home at a time is the country with most invoice lines up to then.
Customers move rarely, so the history holds one row per unbroken stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.plans.common import country_names
from tillroll.schema import RetailTables


def customer_country_history(t: RetailTables) -> DataFrame:
    """``customer_id``, ``valid_from``, ``valid_to`` (null: still valid), ``country``, ``invoices`` and ``abroad``.

    ``invoices`` counts the customer's invoices dated within the stretch, and
    ``abroad`` those of them from another country.  Cancelled invoices count; those
    without lines, customer or known country don't.  Ties go to the smaller name.
    """
    lines = t.invoice_items.groupBy("invoice_no").agg(F.count(F.lit(1)).alias("lines"))
    counted = t.invoices.where("customer_id is not null").join(country_names(t), "country_id").join(lines, "invoice_no")
    # One row per customer, time and country: a customer's windows hold no more rows than the shop was open minutes.
    at_times = counted.groupBy("customer_id", "invoice_date", "country").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("invoices")
    )
    total = F.sum("lines").over(Window.partitionBy("customer_id", "country").orderBy("invoice_date"))
    # Totals only grow, so the leader so far is the country of the highest total of any earlier row.
    customer = Window.partitionBy("customer_id")
    leader = F.min(F.struct((-F.col("total")).alias("total"), "country")).over(customer.orderBy("invoice_date"))
    in_order = customer.orderBy("invoice_date", "country")
    homes = at_times.withColumn("total", total).withColumn("home", leader["country"])
    moved = F.coalesce(F.lag("home").over(in_order) != F.col("home"), F.lit(True)).cast("int")
    stretch = F.sum("moved").over(in_order)
    stretches = homes.withColumn("moved", moved).withColumn("stretch", stretch).groupBy("customer_id", "stretch").agg(
        F.min("invoice_date").alias("valid_from"),
        F.first("home").alias("country"),
        F.sum("invoices").alias("invoices"),
        F.sum(F.when(F.col("country") != F.col("home"), F.col("invoices")).otherwise(0)).alias("abroad"),
    )
    valid_to = F.lead("valid_from").over(customer.orderBy("valid_from"))
    return stretches.select("customer_id", "valid_from", valid_to.alias("valid_to"), "country", "invoices", "abroad")


def home_at(events: DataFrame, history: DataFrame, time: str) -> DataFrame:
    """``events`` with ``home``: the country that the history gives their ``customer_id`` at ``time``, null if none yet."""
    stretches = history.select(F.col("customer_id").alias("_customer"), "valid_from", "valid_to", F.col("country").alias("home"))
    then = (F.col(time) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(time) < F.col("valid_to")))
    found = events.join(stretches, (F.col("customer_id") == F.col("_customer")) & then, "left")
    return found.drop("_customer", "valid_from", "valid_to")


# Reference SQL (DuckDB) over views named after the tables.
CUSTOMER_COUNTRY_HISTORY_SQL = """
WITH n AS (SELECT invoice_no, count(*) AS lines FROM invoice_items GROUP BY 1),
i AS (SELECT v.customer_id, v.invoice_date AS t, c.name AS country, n.lines
      FROM invoices v JOIN countries c USING (country_id) JOIN n USING (invoice_no) WHERE v.customer_id IS NOT NULL),
times AS (SELECT DISTINCT customer_id, t FROM i),
sums AS (SELECT times.customer_id, times.t, i.country, sum(i.lines) AS total
         FROM times JOIN i ON i.customer_id = times.customer_id AND i.t <= times.t GROUP BY ALL),
homes AS (SELECT customer_id, t, country AS home FROM sums
          QUALIFY row_number() OVER (PARTITION BY customer_id, t ORDER BY total DESC, country) = 1),
starts AS (SELECT customer_id, t AS valid_from, home FROM homes
           QUALIFY home IS DISTINCT FROM lag(home) OVER (PARTITION BY customer_id ORDER BY t)),
spans AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to FROM starts)
SELECT s.customer_id, s.valid_from, s.valid_to, s.home AS country, count(*) AS invoices,
       count(*) FILTER (WHERE i.country <> s.home) AS abroad
FROM spans s JOIN i ON i.customer_id = s.customer_id AND i.t >= s.valid_from AND (s.valid_to IS NULL OR i.t < s.valid_to)
GROUP BY ALL
"""
