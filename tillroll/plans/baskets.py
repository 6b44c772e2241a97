"""Products that customers buy together, for cross-selling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.exact import exact_ratio, ratio_sql
from tillroll.functions.text import fold
from tillroll.operators import populations as P
from tillroll.plans.overview import _GOODS
from tillroll.schema import RetailTables
from tillroll.session import checkpoint_root

_WIDE = T.DecimalType(19, 0)


def codes_by_invoice(t: RetailTables) -> DataFrame:
    """Each code on each live invoice, once.

    Few lines repeat, so they are dealt out before repeats are dropped: no task
    holds all lines of a large file.
    """
    return P.live_lines(t).select("invoice_no", "stock_code").repartition("invoice_no", "stock_code").distinct()


def products_bought_together(t: RetailTables, min_pct: int = 1) -> DataFrame:
    """Ordered pairs of real products found together in at least ``min_pct`` percent of baskets.

    A pair can only be that frequent if both products are, so rarer products
    leave before any pair is formed.  Baskets hold few products on average,
    which bounds the number of frequent ones whatever the number of baskets.
    """
    checkpoint_root(t.invoice_items.sparkSession)
    held = P.only_real_products(codes_by_invoice(t), t).withColumn("code", fold(F.col("stock_code"))).checkpoint()
    total = held.agg(F.count_distinct("invoice_no")).scalar()
    spelling = held.select("code", "stock_code").distinct().groupBy("code").agg(F.min("stock_code").alias("stock_code"))
    contents = held.select("invoice_no", "code").distinct()
    frequent = (
        contents.groupBy("code")
        .agg(F.count(F.lit(1)).alias("alone"))
        .where(F.col("alone") * 100 >= total * min_pct)
        .join(spelling, "code")
    )
    baskets = contents.join(frequent.select("code"), "code", "left_semi")
    other = baskets.select("invoice_no", F.col("code").alias("with_key"))
    pairs = (
        baskets.join(other, "invoice_no")
        .where(F.col("code") < F.col("with_key"))
        .groupBy("code", "with_key")
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") * 100 >= total * min_pct)
    )
    turned = pairs.select(F.col("with_key").alias("code"), F.col("code").alias("with_key"), "baskets")
    partner = frequent.select(
        F.col("code").alias("with_key"), F.col("stock_code").alias("with_code"), F.col("alone").alias("with_alone")
    )
    both = pairs.unionByName(turned).join(frequent, "code").join(partner, "with_key")
    seen = F.col("baskets").cast(_WIDE) * total.cast(_WIDE)
    expected = F.col("alone").cast(_WIDE) * F.col("with_alone").cast(_WIDE)
    return both.select(
        "stock_code",
        "with_code",
        "baskets",
        exact_ratio(F.col("baskets"), F.col("alone"), multiplier=100, scale_in=0).alias("confidence_pct"),
        exact_ratio(seen, expected, scale_in=0).alias("lift"),
    )


# Reference SQL (DuckDB) over views named after the tables.
PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH g AS (SELECT DISTINCT invoice_no, upper(stock_code) AS k FROM {_GOODS}),
names AS (SELECT upper(stock_code) AS k, min(stock_code) AS code FROM {_GOODS} GROUP BY 1),
b AS (SELECT count(DISTINCT invoice_no) AS total FROM g),
c AS (SELECT k, count(*) AS n FROM g GROUP BY k),
p AS (SELECT x.k AS k1, y.k AS k2, count(*) AS n FROM g x JOIN g y ON x.invoice_no = y.invoice_no AND x.k <> y.k
      GROUP BY 1, 2)
SELECT n1.code AS stock_code, n2.code AS with_code, p.n AS baskets,
       {ratio_sql("p.n", "c1.n", multiplier=100)} AS confidence_pct,
       {ratio_sql("p.n * b.total", "c1.n * c2.n")} AS lift
FROM p JOIN c c1 ON p.k1 = c1.k JOIN c c2 ON p.k2 = c2.k JOIN names n1 ON p.k1 = n1.k JOIN names n2 ON p.k2 = n2.k, b
WHERE p.n * 100 >= b.total
"""
