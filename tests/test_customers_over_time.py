"""Silent customers in a stream that stops and restarts, homes at any date, and summaries of bounded size."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from tillroll.plans import home_country, overlap
from tillroll.schema import INVOICES, RetailTables, read_tables
from tillroll.streaming.dormant import DORMANT_CUSTOMER_ALERTS_SQL, dormant_customer_alerts


def test_alerts_survive_batches_and_restarts(spark, data_dir, scratch_dir):
    root, source = f"{data_dir}/sf0.001", f"{scratch_dir}/invoices"
    os.makedirs(source)
    table = pq.read_table(f"{root}/invoices.parquet").sort_by("invoice_date")
    step = -(-table.num_rows // 7)
    seen = []
    for part in range(7):
        path = f"{source}/{part}.parquet"
        pq.write_table(table.slice(part * step, step), path)
        os.utime(path, (1_700_000_000 + part,) * 2)
        if part in (1, 2, 6):  # the last run reads several batches
            dormant_customer_alerts(spark, source, f"{scratch_dir}/alerts", f"{scratch_dir}/state", maxFilesPerTrigger=1).awaitTermination()
            seen.append(spark.read.parquet(f"{scratch_dir}/alerts").count())
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch_dir}/alerts").collect())
    assert got == sorted(duckdb_rows(root, DORMANT_CUSTOMER_ALERTS_SQL)[1])
    assert 0 < seen[0] <= seen[1] < seen[2]


def test_a_guest_can_set_off_an_alert(spark, scratch_dir):
    # Made-up orders: customer 1 buys on days 1 and 3, so silence is unusual from day 8 on.
    def write(name, rows):
        days = [dt.datetime(2020, 1, day, 10) for _, day in rows]
        columns = [[f"{name}{i}" for i in range(len(rows))], [c for c, _ in rows], [1] * len(rows), days, [0] * len(rows)]
        types = [pa.string(), pa.int64(), pa.int32(), pa.timestamp("us"), pa.int32()]
        os.makedirs(f"{scratch_dir}/in", exist_ok=True)
        pq.write_table(pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=INVOICES.names), f"{scratch_dir}/in/{name}.parquet")
        dormant_customer_alerts(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
        return [(r.customer_id, r.last_order.day, r.order_days, r.alert_date.day) for r in spark.read.parquet(f"{scratch_dir}/out").collect()]

    assert write("a", [(1, 1), (1, 3), (None, 7)]) == []
    assert write("b", [(None, 8)]) == [(1, 3, 2, 8)]
    assert write("c", [(1, 9), (None, 10)]) == [(1, 3, 2, 8)]


def test_home_at_every_invoice(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    history = home_country.customer_country_history(t).cache()
    homes = home_country.home_at(t.invoices.where("customer_id is not null"), history, "invoice_date")
    assert homes.count() == t.invoices.where("customer_id is not null").count()  # stretches never overlap
    first = history.groupBy("customer_id").agg(F.min("valid_from").alias("first"))
    gaps = homes.join(first, "customer_id").where("home is null and invoice_date >= first")
    assert gaps.count() == 0


def test_small_summaries_stay_within_their_error(spark):
    day = dt.datetime(2020, 1, 1)
    orders = spark.range(60_000).select(
        F.col("id").cast("string").alias("invoice_no"), (F.col("id") % 40_000).alias("customer_id"), F.lit(1).alias("country_id"),
        F.when(F.col("id") < 40_000, day).otherwise(day + dt.timedelta(40)).cast("timestamp_ntz").alias("invoice_date"), F.lit(0).alias("is_cancelled"),
    )
    days = overlap.daily_customer_summaries(RetailTables(invoices=orders), log_hashes=12)
    assert days.agg(F.max(F.length("customers"))).first()[0] < 70_000
    months = overlap.period_summaries(days, F.col("day"), log_hashes=12)
    r = overlap.overlaps(months, log_hashes=12).first()
    assert r.in_either == pytest.approx(40_000, rel=0.06) and r.in_both == pytest.approx(20_000, rel=0.09)
