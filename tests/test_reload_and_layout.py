"""Replaced exports, lost stream state, repeated names, short histories and pruned reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.parse import parse_timestamp
from tillroll.plans import approx, models
from tillroll.schema import RetailTables, read_tables
from tillroll.sources.warehouse import read_clustered, read_country, read_months, write_clustered
from tillroll.streaming.feed import process_batch


def test_a_replaced_export_is_read_anew(spark, data_dir, scratch_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/raw_lines.parquet")
    for share in (4, 1):
        part = lines.where(F.col("line_seq") % share == 0)
        part.write.mode("overwrite").parquet(f"{scratch_dir}/raw_lines.parquet")
        assert jobs.coerce_types(spark, scratch_dir).count() == part.count()


def test_a_stream_without_its_commit_log_fails_and_changes_nothing(spark, data_dir, scratch_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/raw_lines.parquet").limit(200)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        process_batch(spark, lines, 1, scratch_dir)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch_dir}/tables/invoice_items.parquet")


def test_countries_that_share_a_name_are_one_row(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    one = t.countries.withColumn("name", F.lit("Albion"))
    assert approx.approx_distinct_customers_by_country(RetailTables(**t.as_dict() | {"countries": one})).count() == 1


def test_a_short_history_gives_no_churn_probability(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    recent = t.invoices.where("invoice_date < '2010-03-01'")
    scored = models.churn_risk_model(RetailTables(**t.as_dict() | {"invoices": recent}))
    assert scored.count() > 0 and scored.where("churn_probability is not null").count() == 0


def test_an_unfinished_quarter_teaches_nothing_about_churn(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    known = RetailTables(**t.as_dict() | {"invoices": t.invoices.where("invoice_date < '2010-11-15'")})
    snapshots = {str(r[0]) for r in models.churn_examples(known).select("snapshot").distinct().collect()}
    assert snapshots == {"2010-01-01", "2010-04-01", "2010-07-01"}  # the last one's quarter ended in September


def test_a_time_followed_by_a_line_break_is_not_a_time(spark):
    rows = spark.createDataFrame([("2010-01-02 03:04\n",), ("2010-01-02 03:04",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp(F.col("t"))).collect()] == [True, False]


def test_filters_on_date_country_and_cancellation_open_few_files(spark, data_dir, scratch_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    path = f"{scratch_dir}/layout"
    write_clustered(t, path, buckets=2)
    dates = read_clustered(spark, path, since=dt.date(2010, 2, 10), before=dt.date(2010, 4, 1)).invoices
    country = t.invoices.groupBy("country_id").count().orderBy(F.desc("count")).first().country_id
    cases = [
        (read_months(spark, path, "2010-02", "2010-03"), "invoice_month", "invoice_date >= '2010-02-01' and invoice_date < '2010-04-01'"),
        (read_clustered(spark, path).invoices.where("is_cancelled = 0"), "is_cancelled", "is_cancelled = 0"),
        (dates, "invoice_month", "invoice_date >= '2010-02-10' and invoice_date < '2010-04-01'"),
        (read_country(spark, path, country), "country_id", f"country_id = {country}"),
    ]
    for found, column, same in cases:
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert column in plan.split("PartitionFilters: [")[1].split("]")[0]
        expected = t.invoices.where(same)
        assert found.exceptAll(expected).count() == 0 and found.count() == expected.count() > 0
