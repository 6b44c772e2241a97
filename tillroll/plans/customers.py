"""Customer reports: acquisition, purchase frequency, lifetime value, gaps, cohorts, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio, ratio_sql
from tillroll.functions.text import month_index, month_index_label, month_label
from tillroll.operators import populations as P
from tillroll.operators.ranking import global_rank, tile_of_rank
from tillroll.plans.common import country_names, share_of_total, top
from tillroll.schema import REPORT_MONEY, RetailTables

# Purchase-frequency buckets: (label, smallest order count, largest order count).
FREQUENCY_SEGMENTS = (
    ("1 order (one-time)", 1, 1),
    ("2-5 orders", 2, 5),
    ("6-10 orders", 6, 10),
    ("11+ orders", 11, None),
)


def new_customers_by_month(t: RetailTables) -> DataFrame:
    return (
        t.customers.groupBy(month_label(F.col("first_seen_at")).alias("cohort_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"))
        .orderBy("cohort_month")
    )


def purchase_frequency(t: RetailTables, segments=FREQUENCY_SEGMENTS) -> DataFrame:
    orders = P.live_registered_invoices(t).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    label = None
    position = None
    for i, (name, low, high) in enumerate(segments):
        hit = F.col("n") >= low if high is None else F.col("n").between(low, high)
        label = (F.when(hit, name) if label is None else label.when(hit, name))
        position = (F.when(hit, i) if position is None else position.when(hit, i))
    per_segment = orders.groupBy(label.alias("segment"), position.alias("_pos")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    return (
        per_segment.where(F.col("segment").isNotNull())
        .select("segment", "customers", share_of_total(F.col("customers")).alias("pct"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def customer_sales(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    """Per registered customer with sales: orders, units and lifetime value."""
    sales = sales if sales is not None else P.sales_by_invoice(t)
    return (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("units").alias("total_units"),
            F.sum("revenue").cast(REPORT_MONEY).alias("ltv"),
            F.max("invoice_date").alias("last_sale"),
        )
    )


def top_customers_by_ltv(t: RetailTables, n: int = 20, sales: DataFrame | None = None) -> DataFrame:
    """Highest lifetime value, shown with the customer's own country (not the invoices')."""
    per_customer = customer_sales(t, sales)
    homes = t.customers.select("customer_id", "country_id").join(country_names(t), "country_id")
    joined = per_customer.join(homes.select("customer_id", "country"), "customer_id")
    ranked = top(joined, n, F.col("ltv").desc(), F.col("customer_id").asc())
    return ranked.select(
        "customer_id",
        "country",
        "total_orders",
        "total_units",
        "ltv",
        exact_ratio(F.col("ltv"), F.col("total_orders")).alias("avg_order_value"),
    )


def customer_gaps(t: RetailTables) -> DataFrame:
    """Per customer with live invoices: gap count, total span in days, and shortest and longest gap.

    Invoices are first counted per customer and day.  Same-day invoices add
    zero gaps, and the window runs over distinct days only, so one customer's
    window partition is bounded by the calendar, not by its invoice count.
    """
    days = P.live_registered_invoices(t).groupBy(
        "customer_id", F.to_date("invoice_date").alias("day")
    ).agg(F.count(F.lit(1)).alias("k"))
    prev_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    days = days.withColumn("gap", F.datediff(F.col("day"), prev_day))
    per_customer = days.groupBy("customer_id").agg(
        (F.sum("k") - 1).alias("gaps"),
        F.datediff(F.max("day"), F.min("day")).alias("span"),
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.max("k").alias("max_same_day"),
    )
    return per_customer.select(
        "customer_id",
        "gaps",
        "span",
        F.when(F.col("max_same_day") > 1, F.lit(0)).otherwise(F.col("min_gap")).alias("min_days"),
        F.coalesce(F.col("max_gap"), F.lit(0)).alias("max_days"),
    )


def _pool_gaps(per_customer: DataFrame, *keys) -> DataFrame:
    """Pool customers' gaps: mean over all gaps (1 place), extremes, and customers with a gap."""
    repeaters = per_customer.where(F.col("gaps") > 0)
    return repeaters.groupBy(*keys).agg(
        exact_ratio(F.sum("span"), F.sum("gaps"), places=1, scale_in=0).alias("avg_days_between_orders"),
        F.min("min_days").cast("long").alias("min_days"),
        F.max("max_days").cast("long").alias("max_days"),
        F.count(F.lit(1)).alias("customers_with_repeat"),
    )


def order_gap_stats(t: RetailTables) -> DataFrame:
    """Pooled calendar-day gaps between each customer's consecutive live invoices."""
    return _pool_gaps(customer_gaps(t))


def repeat_purchase_interval_by_segment(t: RetailTables, as_of=None) -> DataFrame:
    """Order-gap statistics per RFM segment: how often each segment's customers buy again.

    Segments as in the RFM segment report; gaps as in the order-gap report,
    from each customer's live invoices.  Segments without a repeat buyer
    still appear, with null gap figures.
    """
    from tillroll.plans.rfm import rfm_segments

    segments = rfm_segments(t, as_of).select("customer_id", "segment")
    sizes = segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
    pooled = _pool_gaps(segments.join(customer_gaps(t), "customer_id"), "segment")
    return (
        sizes.join(pooled, "segment", "left")
        .select(
            "segment",
            "customers",
            F.coalesce("customers_with_repeat", F.lit(0)).alias("customers_with_repeat"),
            "avg_days_between_orders",
            "min_days",
            "max_days",
        )
        .orderBy("segment")
    )


def cohort_retention(t: RetailTables, horizon: int = 3) -> DataFrame:
    """Customers of each first-active-month cohort active exactly k months later.

    Works on distinct (customer, month) pairs; the per-customer window is
    bounded by the number of months in the data.
    """
    active = (
        P.live_registered_invoices(t)
        .select("customer_id", month_index(F.col("invoice_date")).alias("m"))
        .distinct()
    )
    active = active.withColumn("cohort", F.min("m").over(Window.partitionBy("customer_id")))
    offset = F.col("m") - F.col("cohort")
    counts = [F.count_if(offset == k).alias(f"month_{k}") for k in range(horizon + 1)]
    return (
        active.groupBy("cohort")
        .agg(F.count_if(offset == 0).alias("cohort_size"), *counts)
        .select(month_index_label(F.col("cohort")).alias("cohort_month"), "cohort_size",
                *[f"month_{k}" for k in range(horizon + 1)])
        .orderBy("cohort_month")
    )


def rank_customers_by_ltv(t: RetailTables, tiles: int = 10, sales: DataFrame | None = None) -> DataFrame:
    """Exact rank and decile of every customer by lifetime value, ties by id."""
    per_customer = customer_sales(t, sales).select("customer_id", "ltv")
    ranked = global_rank(
        per_customer, [F.col("ltv").desc(), F.col("customer_id").asc()], "ltv_rank", "_n"
    )
    return ranked.select(
        "customer_id",
        "ltv",
        "ltv_rank",
        tile_of_rank(F.col("ltv_rank"), F.col("_n"), tiles).alias("decile"),
    )


def revenue_concentration(t: RetailTables, tiles: int = 10, sales: DataFrame | None = None) -> DataFrame:
    """Share of revenue of the top ceil(N / tiles) customers by lifetime value against the rest."""
    ranked = rank_customers_by_ltv(t, tiles, sales)
    segment = F.when(F.col("decile") == 1, "Top 10%").otherwise("Bottom 90%")
    per_segment = ranked.groupBy(segment.alias("segment")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("ltv").cast(REPORT_MONEY).alias("total_revenue")
    )
    return per_segment.select(
        "segment", "customers", "total_revenue", share_of_total(F.col("total_revenue")).alias("revenue_pct")
    )


def customer_profile(t: RetailTables, sales: DataFrame | None = None) -> DataFrame:
    """One row per stored customer: country, first seen, order counts, last order and sales value."""
    invoice_stats = t.invoices.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_if(F.col("is_cancelled") == 0).alias("orders"),
        F.count_if(F.col("is_cancelled") == 1).alias("cancellations"),
        F.max(F.when(F.col("is_cancelled") == 0, F.col("invoice_date"))).alias("last_order"),
    )
    value = customer_sales(t, sales).select("customer_id", "ltv")
    base = t.customers.join(country_names(t), "country_id", "left")
    return (
        base.join(invoice_stats, "customer_id", "left")
        .join(value, "customer_id", "left")
        .select(
            "customer_id",
            "country",
            "first_seen_at",
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("cancellations", F.lit(0)).alias("cancellations"),
            "last_order",
            F.coalesce("ltv", F.lit(0).cast(REPORT_MONEY)).cast(REPORT_MONEY).alias("ltv"),
        )
    )


def multi_country_customers(t: RetailTables) -> DataFrame:
    """Registered customers whose live invoices go to more than one country."""
    per_customer = P.live_registered_invoices(t).groupBy("customer_id").agg(
        F.count_distinct("country_id").alias("countries"), F.count(F.lit(1)).alias("invoices")
    )
    return per_customer.where(F.col("countries") > 1)


# Reference SQL (DuckDB) stating what each report returns, over views named
# after the tables.  The tests compare the Spark reports with these.
_LIVE_REG = "(SELECT * FROM invoices WHERE is_cancelled = 0 AND customer_id IS NOT NULL)"
_SALES_REG = """(SELECT l.*, i.customer_id, i.invoice_date FROM invoice_items l
    JOIN invoices i ON l.invoice_no = i.invoice_no
    WHERE i.is_cancelled = 0 AND l.quantity > 0 AND l.unit_price > 0 AND i.customer_id IS NOT NULL)"""
_LTV = f"""(SELECT customer_id, CAST(sum(line_total) AS DECIMAL(20,2)) AS ltv
    FROM {_SALES_REG} GROUP BY customer_id)"""

NEW_CUSTOMERS_BY_MONTH_SQL = """
SELECT strftime(first_seen_at, '%Y-%m') AS cohort_month, count(*) AS new_customers
FROM customers GROUP BY 1 ORDER BY 1
"""

PURCHASE_FREQUENCY_SQL = f"""
WITH n AS (SELECT customer_id, count(*) AS n FROM {_LIVE_REG} GROUP BY customer_id),
s AS (SELECT CASE WHEN n = 1 THEN '1 order (one-time)' WHEN n <= 5 THEN '2-5 orders'
                  WHEN n <= 10 THEN '6-10 orders' ELSE '11+ orders' END AS segment,
             count(*) AS customers, min(n) AS lo FROM n GROUP BY 1)
SELECT segment, customers, {ratio_sql("customers", "sum(customers) OVER ()", multiplier=100)} AS pct
FROM s ORDER BY lo
"""

TOP_CUSTOMERS_BY_LTV_SQL = f"""
WITH s AS (SELECT customer_id, count(DISTINCT invoice_no) AS total_orders,
                  CAST(sum(quantity) AS BIGINT) AS total_units, CAST(sum(line_total) AS DECIMAL(20,2)) AS ltv
           FROM {_SALES_REG} GROUP BY customer_id)
SELECT s.customer_id, c.name AS country, s.total_orders, s.total_units, s.ltv,
       {ratio_sql("s.ltv", "s.total_orders")} AS avg_order_value
FROM s JOIN customers cu ON s.customer_id = cu.customer_id JOIN countries c ON cu.country_id = c.country_id
ORDER BY s.ltv DESC, s.customer_id ASC LIMIT 20
"""

ORDER_GAP_STATS_SQL = f"""
WITH g AS (SELECT customer_id,
                  date_diff('day', CAST(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS DATE),
                            CAST(invoice_date AS DATE)) AS gap
           FROM {_LIVE_REG})
SELECT {ratio_sql("sum(gap)", "count(gap)", places=1)} AS avg_days_between_orders,
       CAST(min(gap) AS BIGINT) AS min_days, CAST(max(gap) AS BIGINT) AS max_days,
       count(DISTINCT customer_id) FILTER (WHERE gap IS NOT NULL) AS customers_with_repeat
FROM g
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS m FROM {_LIVE_REG}),
c AS (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort FROM a)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month,
       count(*) FILTER (WHERE m = cohort) AS cohort_size,
       count(*) FILTER (WHERE m - cohort = 0) AS month_0, count(*) FILTER (WHERE m - cohort = 1) AS month_1,
       count(*) FILTER (WHERE m - cohort = 2) AS month_2, count(*) FILTER (WHERE m - cohort = 3) AS month_3
FROM c GROUP BY cohort ORDER BY cohort_month
"""

RANK_CUSTOMERS_BY_LTV_SQL = f"""
SELECT customer_id, ltv, row_number() OVER (ORDER BY ltv DESC, customer_id ASC) AS ltv_rank,
       CAST(ntile(10) OVER (ORDER BY ltv DESC, customer_id ASC) AS INTEGER) AS decile
FROM {_LTV}
"""

REVENUE_CONCENTRATION_SQL = f"""
WITH r AS (SELECT ltv, ntile(10) OVER (ORDER BY ltv DESC, customer_id ASC) AS d FROM {_LTV}),
s AS (SELECT CASE WHEN d = 1 THEN 'Top 10%' ELSE 'Bottom 90%' END AS segment, count(*) AS customers,
             CAST(sum(ltv) AS DECIMAL(20,2)) AS total_revenue FROM r GROUP BY 1)
SELECT segment, customers, total_revenue,
       {ratio_sql("total_revenue", "sum(total_revenue) OVER ()", multiplier=100)} AS revenue_pct
FROM s
"""

CUSTOMER_PROFILE_SQL = f"""
SELECT cu.customer_id, co.name AS country, cu.first_seen_at,
       (SELECT count(*) FROM invoices i WHERE i.customer_id = cu.customer_id AND i.is_cancelled = 0) AS orders,
       (SELECT count(*) FROM invoices i WHERE i.customer_id = cu.customer_id AND i.is_cancelled = 1) AS cancellations,
       (SELECT max(invoice_date) FROM invoices i WHERE i.customer_id = cu.customer_id AND i.is_cancelled = 0) AS last_order,
       CAST(coalesce(l.ltv, 0) AS DECIMAL(20,2)) AS ltv
FROM customers cu LEFT JOIN countries co ON cu.country_id = co.country_id
LEFT JOIN {_LTV} l ON l.customer_id = cu.customer_id
"""

MULTI_COUNTRY_CUSTOMERS_SQL = f"""
SELECT customer_id, count(DISTINCT country_id) AS countries, count(*) AS invoices
FROM {_LIVE_REG} GROUP BY customer_id HAVING count(DISTINCT country_id) > 1
"""

def _segment_gap_sql(template: str) -> str:
    from tillroll.plans import rfm

    return template.replace("{rfm_case}", rfm.RFM_SEGMENT_CASE_SQL).replace("{rfm_scored}", rfm.RFM_SCORED_SQL)


REPEAT_PURCHASE_INTERVAL_BY_SEGMENT_SQL = f"""
WITH g AS (SELECT customer_id,
                  date_diff('day', CAST(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS DATE),
                            CAST(invoice_date AS DATE)) AS gap
           FROM {_LIVE_REG}),
s AS (SELECT customer_id, {{rfm_case}} AS segment FROM {{rfm_scored}}),
p AS (SELECT s.segment, {ratio_sql("sum(g.gap)", "count(g.gap)", places=1)} AS avg_days_between_orders,
             CAST(min(g.gap) AS BIGINT) AS min_days, CAST(max(g.gap) AS BIGINT) AS max_days,
             count(DISTINCT g.customer_id) FILTER (WHERE g.gap IS NOT NULL) AS customers_with_repeat
      FROM s JOIN g ON s.customer_id = g.customer_id GROUP BY s.segment),
z AS (SELECT segment, count(*) AS customers FROM s GROUP BY segment)
SELECT z.segment, z.customers, coalesce(p.customers_with_repeat, 0) AS customers_with_repeat,
       p.avg_days_between_orders, p.min_days, p.max_days
FROM z LEFT JOIN p ON z.segment = p.segment ORDER BY z.segment
"""
REPEAT_PURCHASE_INTERVAL_BY_SEGMENT_SQL = _segment_gap_sql(REPEAT_PURCHASE_INTERVAL_BY_SEGMENT_SQL)
