"""Alerts about customers who stay silent for much longer than usual, from a stream of invoices.

The state of a customer is three numbers, and a timer set for the date of its alert.
The stream's clock is the latest invoice of anyone, so an alert is written even if
the customer sends nothing more.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.functions.text import wall_clock_instant
from tillroll.schema import INVOICES

ALERTS = "customer_id long, last_order date, order_days long, alert_date date"
STATE = "first int, last int, days int, alerted boolean"  # dates as days since 1970
EPOCH = dt.date(1970, 1, 1)
DAY_MS = 86_400_000
LATENESS_MS = 1_000  # so that an invoice with the same time as the latest one so far is not late


def alert_day(first: int, last: int, days: int, factor: float) -> int:
    """The first day that is more than ``factor`` usual gaps after ``last``; the gap is the mean one so far."""
    return last + int(factor * (last - first) / (days - 1)) + 1


def dormant_customer_alerts(
    spark: SparkSession, source: str, target: str, checkpoint: str, factor: float = 2.0, **options
) -> StreamingQuery:
    """Start the stream: invoices at ``source`` in, one row per silence out to ``target``.

    Invoices must arrive in the order of their dates.  A customer's order days are the
    dates of its live invoices.  From the second on, a silence of more than
    ``factor`` usual gaps gives one alert, once the stream has reached its date.  Restarting
    from ``checkpoint`` neither loses nor repeats an alert.
    """
    invoices = spark.readStream.schema(INVOICES).options(**options).parquet(source)
    timed = invoices.withColumn("time", wall_clock_instant(F.col("invoice_date"))).withWatermark("time", f"{LATENESS_MS} milliseconds")
    ordered = F.col("customer_id").isNotNull() & (F.col("is_cancelled") == 0)
    # The condition names the time, so Spark cannot apply it before the clock has seen the invoices of guests.
    orders = timed.where(F.when(F.col("time").isNull(), False).otherwise(ordered))
    orders = orders.select("customer_id", "time", F.unix_date(F.to_date("invoice_date")).alias("day"))

    def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        first, last, days, alerted = state.get if state.exists else (None, None, 0, False)
        alerts = []

        def silent_until(day: int | None) -> None:
            due = alert_day(first, last, days, factor) if days > 1 and not alerted else None
            if due is not None and (day is None or day >= due):
                alerts.append((key[0], _date(last), days, _date(due)))

        if state.hasTimedOut:
            silent_until(None)
            alerted = True
        else:
            for day in sorted(set().union(*(batch["day"].tolist() for batch in batches))):
                if last is None or day > last:
                    silent_until(day)
                    first, last, days, alerted = first if days else day, day, days + 1, False
        state.update((first, last, days, alerted))
        if days > 1 and not alerted:
            due = alert_day(first, last, days, factor) * DAY_MS - LATENESS_MS - 1
            state.setTimeoutTimestamp(max(due, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame(alerts, columns=["customer_id", "last_order", "order_days", "alert_date"])

    alerts = orders.groupBy("customer_id").applyInPandasWithState(watch, ALERTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("path", target).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def _date(day: int) -> dt.date:
    return EPOCH + dt.timedelta(int(day))


# Reference SQL (DuckDB) over a view named after the table.
DORMANT_CUSTOMER_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS day FROM invoices
           WHERE is_cancelled = 0 AND customer_id IS NOT NULL),
n AS (SELECT customer_id, day, lead(day) OVER w AS next, row_number() OVER w AS days, day - min(day) OVER w AS since
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY day)),
a AS (SELECT *, day + CAST(floor(2.0 * since / (days - 1)) + 1 AS INTEGER) AS alert_date FROM n WHERE days > 1)
SELECT customer_id, day AS last_order, days AS order_days, alert_date FROM a
WHERE (next IS NULL OR next >= alert_date) AND alert_date <= (SELECT CAST(max(invoice_date) AS DATE) FROM invoices)
"""
