"""Approximate reports: sketches instead of exact distinct counts, sorts and tiles.

Each trades a small, bounded error for a single aggregation pass with
fixed-size state per group (HyperLogLog++ for distinct counts, the
Greenwald-Khanna summary behind ``percentile_approx`` for quantiles).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import month_label
from tillroll.operators import populations as P
from tillroll.plans.common import country_names
from tillroll.plans.overview import goods_totals
from tillroll.plans.rfm import rfm_base
from tillroll.schema import REPORT_MONEY, RetailTables

# Relative standard deviation of the distinct-count sketches: 0.5 % keeps
# every group within 2 % with a wide margin.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile summaries: 1 / 10,000 of the rows.
QUANTILE_ACCURACY = 10_000


def approx_active_customers_by_month(t: RetailTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        P.live_invoices(t)
        .groupBy(month_label(F.col("invoice_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("invoice_count"),
            F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers"),
        )
        .orderBy("month")
    )


def approx_distinct_customers_by_country(t: RetailTables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row per country name; countries that share a name are counted together."""
    named = P.live_registered_invoices(t).join(country_names(t), "country_id")
    return named.groupBy("country").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers"),
    )


def approx_invoice_value_quantiles(
    t: RetailTables, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    values = P.sales_by_invoice(t).agg(
        F.percentile_approx("revenue", list(quantiles), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast(REPORT_MONEY).alias("value")
    )


def approx_top_products_by_quantity(t: RetailTables, n: int = 10) -> DataFrame:
    """Heavy hitters by units among real products on live invoices.

    Group totals come from a partially aggregated sum (map-side combined, one
    row per group and task), and the top ``n`` from a bounded top-k that never
    sorts all groups; the estimate is then exact, within every tolerance.
    """
    totals = goods_totals(t)
    return (
        totals.orderBy(F.col("total_qty").desc(), F.col("_code_key").asc_nulls_last(), F.col("_desc_key").asc_nulls_last())
        .limit(n)
        .select("stock_code", "description", F.col("total_qty").cast("double").alias("est_qty"))
    )


def approx_rfm_quintile_scores(t: RetailTables, as_of=None, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """RFM scores 1-5 against approximate quintile cut points, without a global sort.

    Unlike the exact tiles, equal values always get equal scores.  Recency is
    scored in reverse: the most recent fifth scores 5.
    """
    base = rfm_base(t, as_of)
    cuts = [0.2, 0.4, 0.6, 0.8]
    points = base.agg(
        F.struct(
            F.percentile_approx("recency", cuts, accuracy).alias("r"),
            F.percentile_approx("frequency", cuts, accuracy).alias("f"),
            F.percentile_approx("monetary", cuts, accuracy).alias("m"),
        )
    ).scalar()
    r_cuts, f_cuts, m_cuts = points["r"], points["f"], points["m"]

    def above(col, arr):
        return sum(F.when(F.col(col) > F.element_at(arr, i), 1).otherwise(0) for i in range(1, 5))

    return base.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(5) - above("recency", r_cuts)).cast("int").alias("r_score"),
        (F.lit(1) + above("frequency", f_cuts)).cast("int").alias("f_score"),
        (F.lit(1) + above("monetary", m_cuts)).cast("int").alias("m_score"),
    )
