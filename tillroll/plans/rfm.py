"""RFM (recency, frequency, monetary) values, quintile scores and segments.

Recency is counted in calendar days to ``as_of``; by default the day after
the latest invoice of any kind.  Scores are exact equal-count quintiles, 5
best, computed with the distributed ranking in ``operators.ranking`` so that
no step gathers all customers into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio, ratio_sql
from tillroll.operators import populations as P
from tillroll.operators.ranking import global_tile
from tillroll.plans.common import share_of_total
from tillroll.schema import REPORT_MONEY, RetailTables

# Segment rules in priority order; the first that holds wins.  Each bound is
# (minimum, maximum) of r, f and m, None meaning unbounded.
SEGMENT_RULES = (
    ("Champions", (4, None), (4, None), (4, None)),
    ("Loyal Customers", (3, None), (3, None), (None, None)),
    ("Recent Customers", (4, None), (None, 2), (None, None)),
    ("Potential Loyalists", (3, None), (None, 2), (3, None)),
    ("At Risk", (None, 2), (4, None), (4, None)),
    ("Cant Lose Them", (None, 2), (3, None), (None, None)),
    ("Lost", (None, 2), (None, 2), (None, 2)),
)
FALLBACK_SEGMENT = "Need Attention"


def default_as_of(t: RetailTables) -> Column:
    """The day after the latest invoice date, as a scalar subquery."""
    return t.invoices.agg(F.date_add(F.to_date(F.max("invoice_date")), 1)).scalar()


def _as_of_column(t: RetailTables, as_of) -> Column:
    if as_of is None:
        return default_as_of(t)
    if isinstance(as_of, (str, dt.date)):
        return F.lit(as_of).cast("date")
    return as_of


def rfm_base(t: RetailTables, as_of=None, sales: DataFrame | None = None) -> DataFrame:
    """Recency, frequency and monetary value of every customer with sales lines."""
    sales = sales if sales is not None else P.sales_by_invoice(t)
    per_customer = (
        sales.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("invoice_date").alias("_last"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum("revenue").cast(REPORT_MONEY).alias("monetary"),
        )
    )
    return per_customer.select(
        "customer_id",
        F.datediff(_as_of_column(t, as_of), F.to_date("_last")).alias("recency"),
        "frequency",
        "monetary",
    )


def rfm_values(t: RetailTables, as_of=None, n: int = 20, sales: DataFrame | None = None) -> DataFrame:
    return (
        rfm_base(t, as_of, sales)
        .orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
        .limit(n)
    )


def score_rfm(base: DataFrame, tiles: int = 5) -> DataFrame:
    """Add r_score, f_score and m_score: equal-count tiles, ties broken by customer id."""
    cid = F.col("customer_id").asc()
    scored = global_tile(base, [F.col("recency").desc(), cid], tiles, "r_score")
    scored = global_tile(scored, [F.col("frequency").asc(), cid], tiles, "f_score")
    return global_tile(scored, [F.col("monetary").asc(), cid], tiles, "m_score")


def rfm_scores(t: RetailTables, as_of=None, sales: DataFrame | None = None) -> DataFrame:
    return scores_from(score_rfm(rfm_base(t, as_of, sales)))


def _within(score: Column, bounds) -> Column:
    low, high = bounds
    cond = F.lit(True)
    if low is not None:
        cond = cond & (score >= low)
    if high is not None:
        cond = cond & (score <= high)
    return cond


def segment_label(rules=SEGMENT_RULES, fallback: str = FALLBACK_SEGMENT) -> Column:
    """Ordered CASE over (label, r, f, m) rules."""
    expr = None
    for label, r, f, m in rules:
        hit = _within(F.col("r_score"), r) & _within(F.col("f_score"), f) & _within(F.col("m_score"), m)
        expr = F.when(hit, label) if expr is None else expr.when(hit, label)
    return expr.otherwise(fallback) if expr is not None else F.lit(fallback)


def rfm_segments(t: RetailTables, as_of=None, rules=SEGMENT_RULES, sales: DataFrame | None = None) -> DataFrame:
    return segments_from(score_rfm(rfm_base(t, as_of, sales)), rules)


def summarize_segments(segments: DataFrame) -> DataFrame:
    per_segment = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(REPORT_MONEY).alias("total_revenue")
    )
    return per_segment.select(
        "segment",
        "customers",
        share_of_total(F.col("customers")).alias("customer_pct"),
        "total_revenue",
        exact_ratio(F.col("total_revenue"), F.col("customers")).alias("avg_ltv"),
    ).orderBy(F.col("total_revenue").desc(), F.col("segment").asc())


def rfm_segment_summary(
    t: RetailTables, as_of=None, rules=SEGMENT_RULES, sales: DataFrame | None = None
) -> DataFrame:
    """Per segment: customers, their share, and total and mean lifetime value."""
    return summarize_segments(rfm_segments(t, as_of, rules, sales))


# Reference SQL (DuckDB) stating what each report returns, over views named
# after the tables.  The tests compare the Spark reports with these.
RFM_BASE_SQL = """(SELECT i.customer_id,
        CAST(date_diff('day', CAST(max(i.invoice_date) AS DATE),
             (SELECT CAST(max(invoice_date) AS DATE) + INTERVAL 1 DAY FROM invoices)) AS INTEGER) AS recency,
        count(DISTINCT i.invoice_no) AS frequency, CAST(sum(l.line_total) AS DECIMAL(20,2)) AS monetary
    FROM invoice_items l JOIN invoices i ON l.invoice_no = i.invoice_no
    WHERE i.is_cancelled = 0 AND l.quantity > 0 AND l.unit_price > 0 AND i.customer_id IS NOT NULL
    GROUP BY i.customer_id)"""

RFM_SCORED_SQL = f"""(SELECT *,
        CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY monetary ASC, customer_id) AS INTEGER) AS m_score
    FROM {RFM_BASE_SQL})"""

RFM_SEGMENT_CASE_SQL = """CASE
    WHEN r_score >= 4 AND f_score >= 4 AND m_score >= 4 THEN 'Champions'
    WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
    WHEN r_score >= 4 AND f_score <= 2 THEN 'Recent Customers'
    WHEN r_score >= 3 AND f_score <= 2 AND m_score >= 3 THEN 'Potential Loyalists'
    WHEN r_score <= 2 AND f_score >= 4 AND m_score >= 4 THEN 'At Risk'
    WHEN r_score <= 2 AND f_score >= 3 THEN 'Cant Lose Them'
    WHEN r_score <= 2 AND f_score <= 2 AND m_score <= 2 THEN 'Lost'
    ELSE 'Need Attention' END"""

RFM_VALUES_SQL = f"""
SELECT customer_id, recency, frequency, monetary FROM {RFM_BASE_SQL}
ORDER BY monetary DESC, customer_id ASC LIMIT 20
"""

RFM_SCORES_SQL = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_cell,
       {ratio_sql("r_score + f_score + m_score", "3")} AS rfm_avg
FROM {RFM_SCORED_SQL} ORDER BY rfm_avg DESC, customer_id
"""

RFM_SEGMENTS_SQL = f"""
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score,
       {RFM_SEGMENT_CASE_SQL} AS segment
FROM {RFM_SCORED_SQL} ORDER BY monetary DESC, customer_id
"""

RFM_SEGMENT_SUMMARY_SQL = f"""
WITH s AS (SELECT {RFM_SEGMENT_CASE_SQL} AS segment, count(*) AS customers,
                  CAST(sum(monetary) AS DECIMAL(20,2)) AS total_revenue
           FROM {RFM_SCORED_SQL} GROUP BY 1)
SELECT segment, customers, {ratio_sql("customers", "sum(customers) OVER ()", multiplier=100)} AS customer_pct,
       total_revenue, {ratio_sql("total_revenue", "customers")} AS avg_ltv
FROM s ORDER BY total_revenue DESC, segment
"""


def scores_from(scored: DataFrame) -> DataFrame:
    """rfm_scores output from already scored customers."""
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(
            F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
        ).alias("rfm_cell"),
        exact_ratio(total, F.lit(3), scale_in=0).alias("rfm_avg"),
    ).orderBy(F.col("rfm_avg").desc(), F.col("customer_id").asc())


def segments_from(scored: DataFrame, rules=SEGMENT_RULES) -> DataFrame:
    """rfm_segments output from already scored customers."""
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        segment_label(rules).alias("segment"),
    ).orderBy(F.col("monetary").desc(), F.col("customer_id").asc())
