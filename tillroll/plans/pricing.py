"""How the units of an order line answer to the product's price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators import populations as P
from tillroll.plans.overview import _GOODS
from tillroll.schema import RetailTables


def price_response(t: RetailTables) -> DataFrame:
    """Elasticity per real product with at least two prices: -1 means half the units at twice the price.

    It is the slope of a least-squares line through ln(units) against ln(price)
    of the product's lines, and ``r2`` the share of variance that the line explains.

    Lines are first counted per price and quantity, so a best seller's lines never
    meet in one task.  Sums are taken around the means, which keeps them exact
    for prices that hardly differ.
    """
    alike = P.live_lines(t).where("unit_price > 0").groupBy("stock_code", "unit_price", "quantity").agg(F.count(F.lit(1)).alias("n"))
    points = P.only_real_products(alike, t).withColumns(
        {"code": fold(F.col("stock_code")), "x": F.ln(F.col("unit_price").cast("double")), "y": F.ln(F.col("quantity").cast("double"))}
    )
    product = Window.partitionBy("code")

    def off(value: str) -> Column:
        return F.col(value) - F.sum(F.col("n") * F.col(value)).over(product) / F.sum("n").over(product)

    points = points.select("*", off("x").alias("dx"), off("y").alias("dy"))
    n = F.col("n")
    fitted = points.groupBy("code").agg(
        F.min("stock_code").alias("stock_code"),
        F.sum("n").alias("lines"),
        F.count_distinct("unit_price").alias("prices"),
        (F.min("quantity") < F.max("quantity")).alias("varied"),
        F.sum(n * F.col("dx") * F.col("dx")).alias("xx"),
        F.sum(n * F.col("dx") * F.col("dy")).alias("xy"),
        F.sum(n * F.col("dy") * F.col("dy")).alias("yy"),
    ).where("prices > 1")
    slope = F.when(F.col("varied"), F.col("xy") / F.col("xx")).otherwise(0.0)
    share = F.when(F.col("varied"), F.col("xy") * F.col("xy") / (F.col("xx") * F.col("yy")))
    return fitted.select(
        "stock_code",
        "lines",
        "prices",
        F.round(slope, 4).cast("decimal(20,4)").alias("elasticity"),
        F.round(share, 4).cast("decimal(20,4)").alias("r2"),
    )


# Reference SQL (DuckDB) over views named after the tables.
PRICE_RESPONSE_SQL = f"""
SELECT min(stock_code) AS stock_code, count(*) AS lines, count(DISTINCT unit_price) AS prices,
       CAST(round(CASE WHEN min(quantity) = max(quantity) THEN 0
                       ELSE regr_slope(ln(quantity), ln(CAST(unit_price AS DOUBLE))) END, 4) AS DECIMAL(20,4)) AS elasticity,
       CAST(round(CASE WHEN min(quantity) < max(quantity)
                       THEN regr_r2(ln(quantity), ln(CAST(unit_price AS DOUBLE))) END, 4) AS DECIMAL(20,4)) AS r2
FROM {_GOODS} WHERE unit_price > 0 GROUP BY upper(stock_code) HAVING count(DISTINCT unit_price) > 1
"""
