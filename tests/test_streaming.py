"""Streaming loads end equal to the batch load, across several batches and a restart."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.clean import standardize_raw
from tillroll.plans.sales import monthly_revenue
from tillroll.schema import TABLE_NAMES, read_raw_lines, read_tables
from tillroll.session import checkpoint_root
from tillroll.streaming import feed
from tillroll.streaming.feed import process_batch, store_tables, stream_retail_feed
from tillroll.streaming.refresh import streaming_monthly_revenue


def _split_export(root: str, folder: str, parts: int) -> list[str]:
    """Cut the export into ``parts`` files in line_seq order, oldest first."""
    table = pq.read_table(f"{root}/raw_lines.parquet").sort_by("line_seq")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/raw_lines_{i:03d}.parquet"
        paths.append(path)
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return paths


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def export_parts(data_dir, scratch_dir):
    staging = f"{scratch_dir}/parts"
    os.makedirs(staging)
    return _split_export(f"{data_dir}/sf0.001", staging, 4)


def test_replayed_batch_changes_nothing(spark, data_dir, scratch_dir, export_parts):
    target = f"{scratch_dir}/replay"
    batches = [spark.read.parquet(p) for p in export_parts[:2]]
    process_batch(spark, batches[0], 0, target)
    process_batch(spark, batches[1], 1, target)
    store_tables(spark, target)
    first = {n: _rows(df) for n, df in read_tables(spark, f"{target}/tables").as_dict().items()}
    process_batch(spark, batches[1], 1, target)
    store_tables(spark, target)
    again = {n: _rows(df) for n, df in read_tables(spark, f"{target}/tables").as_dict().items()}
    assert first == again


def _write_lines(spark, rows, path):
    from tillroll.schema import RAW_LINES

    spark.createDataFrame(rows, RAW_LINES).coalesce(1).write.parquet(path)


def test_watermark_drops_lines_later_than_the_allowance(spark, scratch_dir):
    # Made-up lines: the second file moves event time on by a day; the third
    # brings a line for an hour still open; the fourth a line for an hour
    # the watermark has already closed.
    from tillroll.streaming.hourly import streaming_hourly_revenue_watermark

    source = f"{scratch_dir}/lines"

    def line(seq, when, qty="1", price="2.00"):
        return (seq, "500", "A1", "MUG", qty, when, price, "11.0", "Albion")

    batches = [
        [line(1, "2011-01-03 09:10:00"), line(2, "2011-01-03 09:50:00")],
        [line(3, "2011-01-04 12:00:00")],
        [line(5, "2011-01-04 11:30:00"), line(6, "2011-01-05 08:00:00")],
        [line(4, "2011-01-03 09:40:00"), line(7, "2011-01-05 09:00:00")],
    ]
    for i, rows in enumerate(batches):
        _write_lines(spark, rows, f"{source}/part={i}")
    import glob

    files = sorted(glob.glob(f"{source}/part=*/*.parquet"))
    flat = f"{scratch_dir}/flat"
    os.makedirs(flat)
    for i, f in enumerate(files):
        dest = f"{flat}/lines_{i}.parquet"
        os.link(f, dest)
        os.utime(dest, (1_700_000_000 + i, 1_700_000_000 + i))
    out = f"{scratch_dir}/hourly"
    streaming_hourly_revenue_watermark(spark, flat, out, f"{scratch_dir}/ckpt", lateness="2 hours").awaitTermination()
    rows = {(r["hour_start"].isoformat(), r["lines"]) for r in spark.read.parquet(out).collect()}
    # 09:00 on the 3rd closed before line 4 arrived, so it keeps its two first lines.
    assert ("2011-01-03T09:00:00", 2) in rows
    # 11:00 on the 4th was still open (within two hours of 12:00) when line 5 arrived.
    assert ("2011-01-04T11:00:00", 1) in rows


def test_rfm_refresh_survives_restart_without_loss_or_repeats(spark, data_dir, scratch_dir, export_parts):
    from tillroll.plans.rfm import rfm_segments
    from tillroll.streaming.refresh import prepare_refresh_warehouse, rfm_incremental_refresh

    root = f"{data_dir}/sf0.001"
    warehouse, checkpoint = f"{scratch_dir}/wh", f"{scratch_dir}/ckpt"
    prepare_refresh_warehouse(spark, root, warehouse)
    source = f"{scratch_dir}/incoming"
    os.makedirs(source)
    for part in export_parts[:2]:
        os.link(part, f"{source}/{os.path.basename(part)}")
    rfm_incremental_refresh(spark, source, warehouse, checkpoint).awaitTermination()
    for part in export_parts[2:]:
        os.link(part, f"{source}/{os.path.basename(part)}")
    rfm_incremental_refresh(spark, source, warehouse, checkpoint).awaitTermination()

    merged = read_tables(spark, warehouse)
    stored = read_tables(spark, root)
    valid = valid_lines_count(spark, root)
    assert merged.invoice_items.count() == stored.invoice_items.count() + valid
    ids = merged.invoice_items.agg(F.countDistinct("item_id"), F.count(F.lit(1))).first()
    assert ids[0] == ids[1]
    assert _rows(spark.read.parquet(f"{warehouse}/rfm_segments")) == _rows(rfm_segments(merged))


def valid_lines_count(spark, root):
    from tillroll.operators.clean import valid_lines

    return valid_lines(standardize_raw(read_raw_lines(spark, root))).count()


def test_a_small_batch_writes_few_rows_and_leaves_no_staging(spark, data_dir, scratch_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/raw_lines.parquet").orderBy("line_seq")
    last = lines.agg(F.max("line_seq")).first()[0]
    process_batch(spark, lines.where(F.col("line_seq") <= last - 20), 0, scratch_dir)
    process_batch(spark, lines.where(F.col("line_seq") > last - 20), 1, scratch_dir)
    for name in feed.MERGES:
        assert spark.read.parquet(f"{scratch_dir}/_state/{name}/batch=000000001").count() <= 20
    assert not [x for x in os.listdir(checkpoint_root(spark).removeprefix("file:")) if x.startswith("batch-lines")]


@pytest.fixture
def small_files(data_dir, scratch_dir):
    """The sf0.001 tables, with the export as four files."""
    root = f"{scratch_dir}/small-files"
    os.makedirs(f"{root}/raw_lines.parquet")
    _split_export(f"{data_dir}/sf0.001", f"{root}/raw_lines.parquet", 4)
    for name in TABLE_NAMES:
        os.symlink(f"{data_dir}/sf0.001/{name}.parquet", f"{root}/{name}.parquet")
    return root


def _batches(target):
    return len([x for x in os.listdir(f"{target}/_checkpoint/commits") if x.isdigit()])


def test_small_files_share_a_batch_of_the_load(spark, data_dir, scratch_dir, small_files):
    target = f"{scratch_dir}/loaded"
    counts = _rows(jobs.stream_retail_feed(spark, small_files, target))
    assert counts == _rows(jobs.load_retail_feed(spark, f"{data_dir}/sf0.001"))
    assert _batches(target) == 1


def test_small_files_share_a_batch_of_the_hourly_report(spark, data_dir, scratch_dir, small_files):
    target = f"{scratch_dir}/hours"
    hours = _rows(jobs.streaming_hourly_revenue_watermark(spark, small_files, target))
    assert hours == _rows(jobs.streaming_hourly_revenue_watermark(spark, f"{data_dir}/sf0.001"))
    assert _batches(target) <= 2  # the last one only closes hours


def test_small_files_share_a_batch_of_the_monthly_report(spark, scratch_dir, small_files):
    target = f"{scratch_dir}/months"
    months = _rows(jobs.streaming_monthly_revenue(spark, small_files, target))
    jobs.load_retail_feed(spark, small_files, f"{scratch_dir}/loaded")
    assert months == _rows(monthly_revenue(read_tables(spark, f"{scratch_dir}/loaded")))
    assert _batches(target) == 1


def test_small_files_share_a_batch_of_the_segments(spark, scratch_dir, small_files):
    from tillroll.plans.rfm import rfm_segments

    target = f"{scratch_dir}/segments"
    segments = _rows(jobs.rfm_incremental_refresh(spark, small_files, target))
    assert segments == _rows(rfm_segments(read_tables(spark, target)))
    assert _batches(target) == 1
