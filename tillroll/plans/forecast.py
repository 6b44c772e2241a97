"""Units of each product that will be sold in the coming weeks.

A product's level is its discounted mean of weekly units, corrected for the season;
the season is that of all products together, as single ones sell too unevenly to
show one.  Weeks count back from the latest invoice, so none is cut short.  Weeks
without any sale at all are gaps in the records, not weeks without demand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import fold
from tillroll.operators import populations as P
from tillroll.schema import RetailTables
from tillroll.session import stored

HALF_LIVES = (4.0, 12.0, 36.0)  # weeks after which a week counts half
WEEKS_OF_YEAR = 52
SMOOTHING = 2  # neighbouring weeks on each side that a week's season is averaged with


def weekly_units(t: RetailTables) -> DataFrame:
    """(code, age, units): units sold per real product and week; the latest seven days have age 0."""
    latest = t.invoices.agg(F.to_date(F.max("invoice_date"))).scalar()
    age = F.floor(F.datediff(latest, F.to_date("invoice_date")) / 7).cast("int").alias("age")
    lines = t.invoice_items.where("quantity > 0").select("invoice_no", "stock_code", "quantity")
    sold = lines.join(P.live_invoices(t).select("invoice_no", age), "invoice_no")
    sold = sold.groupBy("stock_code", "age").agg(F.sum("quantity").alias("units"))
    return P.only_real_products(sold, t).groupBy(fold(F.col("stock_code")).alias("code"), "age").agg(F.sum("units").alias("units"))


def forecast_product_demand(t: RetailTables, weeks: int = 8, half_lives: tuple[float, ...] = HALF_LIVES) -> DataFrame:
    """Expected units of every real product ever sold in each of the coming ``weeks``.

    ``week_start`` is the first of seven days; the first week begins on the day
    after the latest invoice.  Of the ``half_lives`` the one that would have
    predicted the latest ``weeks`` best is used.
    """
    weekly = stored(weekly_units(t), "weekly-units")
    latest = t.invoices.agg(F.to_date(F.max("invoice_date"))).first()[0]
    half_life = half_lives[0] if len(half_lives) == 1 else best_half_life(weekly, latest, weeks, half_lives)
    names = t.products.groupBy(fold(F.col("stock_code")).alias("code")).agg(F.min("stock_code").alias("stock_code"))
    coming = expected_units(weekly, latest, 0, weeks, (half_life,)).join(names, "code")
    start = F.date_add(F.lit(latest), 1 - 7 * (F.col("age") + 1))
    return coming.select("stock_code", start.alias("week_start"), F.round("expected", 2).alias("units"))


def _week_of_year(latest, age: Column) -> Column:
    return F.least(F.floor(F.dayofyear(F.date_sub(F.lit(latest), 7 * age)) / 7), F.lit(WEEKS_OF_YEAR - 1))


def expected_units(weekly: DataFrame, latest, known_from: int, weeks: int, half_lives: tuple[float, ...]) -> DataFrame:
    """(code, half_life, age, expected) for the ``weeks`` after the one of age ``known_from``, from older sales only."""
    past = weekly.where(F.col("age") >= known_from)
    totals = past.groupBy("age").agg(F.sum("units").alias("total")).withColumn("week", _week_of_year(latest, F.col("age")))
    near = F.explode(F.sequence(F.lit(-SMOOTHING), F.lit(SMOOTHING))).alias("step")
    around = totals.select("total", "week", near).select("total", F.pmod(F.col("week") + F.col("step"), F.lit(WEEKS_OF_YEAR)).alias("week"))
    mean = totals.agg(F.avg("total")).scalar()
    season = around.groupBy("week").agg((F.avg("total") / mean).alias("season"))

    tried = F.explode(F.array(*map(F.lit, half_lives))).alias("half_life")
    weight = F.pow(F.lit(0.5), (F.col("age") - known_from) / F.col("half_life"))
    # Seasons of all recorded weeks since a given one: what a product's discounted units are set against.
    since = Window.partitionBy("half_life").orderBy("age").rowsBetween(Window.unboundedPreceding, 1)
    exposure = totals.join(season, "week").select("age", "season", tried)
    exposure = exposure.select("half_life", F.col("age").alias("first"), F.sum(weight * F.col("season")).over(since).alias("weeks_worth"))
    level = past.select("code", "age", "units", tried).groupBy("code", "half_life").agg(
        F.max("age").alias("first"), F.sum(weight * F.col("units")).alias("discounted")
    )
    level = level.join(exposure, ["half_life", "first"]).withColumn("level", F.col("discounted") / F.col("weeks_worth"))
    ahead = F.explode(F.sequence(F.lit(known_from - weeks), F.lit(known_from - 1))).alias("age")
    coming = level.select("code", "half_life", "level", ahead).withColumn("week", _week_of_year(latest, F.col("age")))
    return coming.join(season, "week", "left").select(
        "code", "half_life", "age", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("expected")
    )


def best_half_life(weekly: DataFrame, latest, weeks: int, half_lives: tuple[float, ...]) -> float:
    """The half-life whose forecasts of the latest ``weeks`` are least off in all; the longest if there is no older sale."""
    made = expected_units(weekly, latest, weeks, weeks, half_lives).join(weekly.select("age").distinct(), "age", "left_semi")
    made = made.join(weekly, ["code", "age"], "left")
    off = F.sum(F.abs(F.col("expected") - F.coalesce("units", F.lit(0)))).alias("off")
    best = made.groupBy("half_life").agg(off).orderBy("off", F.desc("half_life")).first()
    return best.half_life if best else max(half_lives)
