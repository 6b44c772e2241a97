"""Demand forecasts against held-out weeks, last year's sales and hand-worked levels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.plans.forecast import expected_units, forecast_product_demand, weekly_units
from tillroll.schema import INVOICE_ITEMS, INVOICES, PRODUCTS, RetailTables, read_tables


def test_forecast_beats_the_same_weeks_of_last_year(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.1")
    weekly = weekly_units(t).cache()
    latest = t.invoices.agg(F.to_date(F.max("invoice_date"))).first()[0]
    made = expected_units(weekly, latest, 4, 4, (12.0,))
    last_year = weekly.select("code", (F.col("age") - 52).alias("age"), F.col("units").alias("before"))
    compared = made.join(weekly, ["code", "age"], "left").join(last_year, ["code", "age"], "left").fillna(0, ["units", "before"])
    off = compared.agg(F.sum(F.abs(F.col("expected") - F.col("units"))), F.sum(F.abs(F.col("before") - F.col("units")))).first()
    assert off[0] < 0.6 * off[1]


def _table(spark, sales, last_day=dt.date(2021, 6, 1)):
    """Made-up sales (code, weeks ago, units), one invoice each."""
    day = dt.datetime.combine(last_day, dt.time(9))
    return RetailTables(
        products=spark.createDataFrame([("A", None, 1), ("b", None, 1), ("POST", None, 0)], PRODUCTS),
        invoices=spark.createDataFrame([(str(i), None, 1, day - dt.timedelta(7 * age), 0) for i, (_, age, _) in enumerate(sales)], INVOICES),
        invoice_items=spark.createDataFrame([(i, str(i), c, None, n, None, None) for i, (c, _, n) in enumerate(sales)], INVOICE_ITEMS),
    )


def test_weeks_without_sales_count_and_gaps_in_the_records_do_not(spark):
    # "A" sells 10 units every week, "b" 20 in every second one; nothing is recorded for 20 weeks.
    ages = [*range(8), *range(28, 80)]
    sales = [("A", age, 10) for age in ages] + [("B", age, 20) for age in ages if age % 2] + [("POST", 0, 999)]
    rows = forecast_product_demand(_table(spark, sales), weeks=3, half_lives=(1000.0,)).collect()
    assert {r.week_start for r in rows} == {dt.date(2021, 6, 2), dt.date(2021, 6, 9), dt.date(2021, 6, 16)}
    assert {r.stock_code for r in rows} == {"A", "b"}
    for r in rows:
        assert r.units == pytest.approx(10, rel=0.25)


def test_forecast_follows_the_season(spark):
    # Twice as much is sold in the 26 weeks around new year as in the others.
    sales = [("A", age, 20 if (dt.date(2021, 6, 1) - dt.timedelta(7 * age)).month in (10, 11, 12, 1, 2, 3) else 10) for age in range(104)]
    rows = forecast_product_demand(_table(spark, sales), weeks=30).collect()
    by_month = {r.week_start.month: r.units for r in rows}
    assert by_month[7] == pytest.approx(10, rel=0.1) and by_month[11] == pytest.approx(20, rel=0.1)


def test_no_sales_give_no_forecast(spark):
    t = _table(spark, [("A", 0, 1)])
    nothing = RetailTables(products=t.products, invoices=t.invoices, invoice_items=t.invoice_items.limit(0))
    assert forecast_product_demand(nothing).count() == 0
    assert forecast_product_demand(t).count() == 8
