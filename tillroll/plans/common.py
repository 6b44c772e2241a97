"""Small helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_ratio
from tillroll.schema import RetailTables


def country_names(t: RetailTables) -> DataFrame:
    """countries as (country_id, country)."""
    return t.countries.select("country_id", F.col("name").alias("country"))


def share_of_total(count: Column, places: int = 2) -> Column:
    """``count * 100 / sum(count)`` over the whole (small, already aggregated) frame."""
    return exact_ratio(count, F.sum(count).over(Window.partitionBy()), places, multiplier=100)


def top(df: DataFrame, n: int | None, *order: Column) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(n) if n is not None else ordered
