"""How many orders each customer will place in the coming half-year, and what they will bring.

A customer may buy in any period of 30 days with a probability of its own, and may
leave for good after any period.  Both probabilities vary between customers by beta
distributions (the BG/BB purchase model).  Customers with equal histories are alike
to the model, so it is fitted on the number of customers per history.  The number of
histories depends on the length of the records, not on the number of customers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import populations as P
from tillroll.schema import RetailTables
from tillroll.session import stored

PERIOD_DAYS = 30
HISTORY = ("again", "latest", "periods")


def purchase_periods(t: RetailTables) -> DataFrame:
    """Orders and revenue per customer and period with sales; ``period`` counts recorded periods from 1.

    Periods count back from the latest invoice, so the latest one is whole.  Periods
    without any sale are gaps in the records, and are not counted.
    """
    latest = t.invoices.agg(F.to_date(F.max("invoice_date"))).scalar()
    age = F.floor(F.datediff(latest, F.to_date("invoice_date")) / PERIOD_DAYS)
    sales = P.sales_by_invoice(t).groupBy("customer_id", age.alias("_age")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("double").alias("revenue")
    )
    sales = stored(sales, "purchase-periods")
    recorded = sales.select("_age").distinct().select("_age", F.row_number().over(Window.orderBy(F.desc("_age"))).alias("period"))
    return sales.where("customer_id is not null").join(recorded, "_age").drop("_age")


def histories(periods: DataFrame) -> DataFrame:
    """Per customer: periods with orders after the first one, the latest of them, and all periods since the first."""
    last = periods.agg(F.max("period")).scalar()
    return periods.groupBy("customer_id").agg(
        (F.count(F.lit(1)) - 1).alias("again"),
        (F.max("period") - F.min("period")).cast("long").alias("latest"),
        (last - F.min("period")).cast("long").alias("periods"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
    )


def _beta_ratio(a: float, b: float, most: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """B(a + x, b + y) / B(a, b) for whole x and y up to ``most``."""
    steps = np.arange(2 * most + 2)
    rising = [np.concatenate([[0.0], np.cumsum(np.log(start + steps))]) for start in (a, b, a + b)]
    return lambda x, y: np.exp(rising[0][x] + rising[1][y] - rising[2][x + y])


def likelihood(parameters: np.ndarray, again: np.ndarray, latest: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Probability of each history: still a customer at its end, or gone after any period since the latest order."""
    most = int(periods.max(initial=0)) + 1
    buys, leaves = _beta_ratio(*parameters[:2], most), _beta_ratio(*parameters[2:], most)
    total = buys(again, periods - again) * leaves(0 * periods, periods)
    for silent in range(most):
        gone = latest + silent < periods
        at = np.where(gone, latest + silent, latest)
        total = total + gone * buys(again, at - again) * leaves(0 * at + 1, at)
    return total


def fit_purchases(again: np.ndarray, latest: np.ndarray, periods: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """The four parameters under which the histories are likeliest, by a search along each and along the last success."""

    def score(logs: np.ndarray) -> float:
        return float(customers @ np.log(likelihood(np.exp(logs), again, latest, periods) + 1e-300))

    at, step = np.zeros(4), 1.0
    best = score(at)
    while step > 1e-3:
        before = at
        for move in np.concatenate([np.eye(4), -np.eye(4)]) * step:
            while (found := score(np.clip(at + move, -7, 7))) > best + 1e-9:
                at, best = np.clip(at + move, -7, 7), found
        onward = np.clip(2 * at - before, -7, 7)
        if (found := score(onward)) > best:
            at, best = onward, found
        elif np.array_equal(at, before):
            step /= 2
    return np.exp(at)


def expected_periods(parameters: np.ndarray, again, latest, periods, ahead: int) -> np.ndarray:
    """Expected number of the next ``ahead`` periods in which a customer of each history orders."""
    most = int(periods.max(initial=0)) + ahead + 1
    buys, leaves = _beta_ratio(*parameters[:2], most), _beta_ratio(*parameters[2:], most)
    stays = sum(leaves(0 * periods, periods + i) for i in range(1, ahead + 1))
    return buys(again + 1, periods - again) * stays / likelihood(parameters, again, latest, periods)


def still_there(parameters: np.ndarray, again, latest, periods) -> np.ndarray:
    """Probability that a customer of each history has not left for good."""
    most = int(periods.max(initial=0)) + 1
    buys, leaves = _beta_ratio(*parameters[:2], most), _beta_ratio(*parameters[2:], most)
    return buys(again, periods - again) * leaves(0 * periods, periods) / likelihood(parameters, again, latest, periods)


def expected_customer_value(t: RetailTables, ahead: int = 6, prior: float = 2.0) -> DataFrame:
    """Per customer with sales: expected orders and revenue of the next ``ahead`` periods (half a year).

    ``still_customer`` is the probability that the customer has not left for good.
    Orders per period with orders, and revenue per order, are the customer's own
    means, drawn to the average customer's as by ``prior`` more observations.
    """
    known = stored(histories(purchase_periods(t)), "purchase-histories")
    counts = known.groupBy(*HISTORY).count().orderBy(*HISTORY).collect()
    history = np.array([row[:3] for row in counts], int).reshape(-1, 3).T
    parameters = fit_purchases(*history, np.array([row[3] for row in counts], float))
    buys = expected_periods(parameters, *history, ahead)
    stays = still_there(parameters, *history)
    rows = [(*map(int, h), float(b), float(s)) for h, b, s in zip(history.T, buys, stays)]
    expected = t.invoices.sparkSession.createDataFrame(rows, "again long, latest long, periods long, active double, still_customer double")

    average = known.agg(
        F.struct(F.avg(F.col("orders") / (F.col("again") + 1)).alias("often"), F.avg(F.col("revenue") / F.col("orders")).alias("value"))
    ).scalar()
    often = (F.col("orders") + prior * average["often"]) / (F.col("again") + 1 + prior)
    value = (F.col("revenue") + prior * average["value"]) / (F.col("orders") + prior)
    return known.join(expected, list(HISTORY)).select(
        "customer_id",
        F.round("still_customer", 4).alias("still_customer"),
        F.round(F.col("active") * often, 4).alias("expected_orders"),
        F.round(F.col("active") * often * value, 2).alias("expected_revenue"),
    )
