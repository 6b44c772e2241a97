"""Products that many customers buy one after another, on later days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio
from tillroll.functions.text import fold
from tillroll.operators import populations as P
from tillroll.schema import RetailTables
from tillroll.session import stored


def purchase_days(t: RetailTables) -> DataFrame:
    """(customer_id, stock_code, days): the dates on which a customer bought a real product, in order.

    Codes that differ in case are one product, shown by the smallest spelling.
    A customer has at most one entry per product, with at most one date per day.
    """
    headers = P.live_registered_invoices(t).select("invoice_no", "customer_id", F.to_date("invoice_date").alias("day"))
    lines = t.invoice_items.where("quantity > 0").select("invoice_no", "stock_code")
    bought = lines.join(headers, "invoice_no").select("customer_id", "stock_code", "day").distinct()
    bought = stored(P.only_real_products(bought, t).withColumn("code", fold(F.col("stock_code"))), "purchase-days")
    names = bought.select("code", "stock_code").distinct().groupBy("code").agg(F.min("stock_code").alias("stock_code"))
    days = bought.groupBy("customer_id", "code").agg(F.sort_array(F.collect_set("day")).alias("days"))
    return days.join(names, "code").select("customer_id", "stock_code", "days")


def purchase_sequences(t: RetailTables, min_pct: int = 35) -> DataFrame:
    """Sequences of two or more products that at least ``min_pct`` percent of customers followed.

    ``confidence_pct`` is the share of those who followed all but the last product.

    Sequences grow by one product at a time, and only frequent ones grow.  Of the
    ways in which a customer followed one, the earliest to end leaves most room
    for what comes next, so one date per customer and sequence is enough.
    """
    days = stored(purchase_days(t), "purchase-days")
    buyers = days.agg(F.count_distinct("customer_id")).scalar()

    def frequent(followed: DataFrame) -> DataFrame:
        counts = followed.groupBy("sequence").agg(F.count(F.lit(1)).alias("customers"))
        return counts.where(F.col("customers") * 100 >= buyers * min_pct)

    def kept(followed: DataFrame, found: DataFrame) -> DataFrame:
        return stored(followed.join(found, "sequence"), "followed-sequences")

    single = days.select("customer_id", F.array("stock_code").alias("sequence"), F.get("days", F.lit(0)).alias("end"))
    followed = kept(single, frequent(single))
    common = stored(days.join(followed.select(F.get("sequence", F.lit(0)).alias("stock_code")).distinct(), "stock_code"), "common-products")
    found = []
    while not followed.isEmpty():
        before = followed.select("customer_id", F.col("end").alias("_end"), F.col("sequence").alias("_start"), F.col("customers").alias("_of"))
        later: Column = F.get(F.filter("days", lambda day: day > F.col("_end")), F.lit(0))
        longer = before.join(common, "customer_id").select(
            "customer_id", "_of", F.concat("_start", F.array("stock_code")).alias("sequence"), later.alias("end")
        )
        longer = stored(longer.where("end is not null"), "longer-sequences")
        followed = kept(longer, frequent(longer))
        found.append(followed.select("sequence", "customers", "_of").distinct())
        followed = followed.drop("_of")
    if not found:
        found = [followed.select("sequence", "customers", F.col("customers").alias("_of"))]
    return reduce(DataFrame.union, found).select(
        F.array_join("sequence", " > ").alias("sequence"),
        "customers",
        exact_ratio(F.col("customers"), F.col("_of"), multiplier=100, scale_in=0).alias("confidence_pct"),
    )
