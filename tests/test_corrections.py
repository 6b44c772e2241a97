"""Corrected exports replace stored invoices once, and change nothing when applied again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tillroll import jobs
from tillroll.operators.clean import standardize_raw
from tillroll.plans.corrections import APPLY_FEED_CORRECTIONS_SQL, apply_feed_corrections
from tillroll.schema import read_raw_lines, read_tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_corrections_match_reference_sql_and_hold(spark, data_dir, scratch_dir, scale):
    root = f"{data_dir}/{scale}"
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    once = jobs.apply_feed_corrections(spark, root, f"{scratch_dir}/once")
    assert_same(once, root, APPLY_FEED_CORRECTIONS_SQL)
    raw, corrected = standardize_raw(read_raw_lines(spark, root)), read_tables(spark, f"{scratch_dir}/once")
    again = apply_feed_corrections(spark, raw, corrected, f"{scratch_dir}/twice")
    assert again.where("action <> 'unchanged' or total_change <> 0").count() == 0 and again.count() == once.count()

    before, twice = read_tables(spark, root), read_tables(spark, f"{scratch_dir}/twice")
    for name, table in twice.as_dict().items():
        assert table.exceptAll(corrected.table(name)).count() == 0 and table.count() == corrected.table(name).count()
    lines = corrected.invoice_items
    assert lines.count() == lines.select("item_id").distinct().count()
    others = before.invoice_items.join(once, "invoice_no", "left_anti")
    assert others.select(lines.columns).exceptAll(lines).count() == 0
    sums = once.agg(F.sum(F.col("new_lines") - F.col("old_lines"))).first()[0]
    assert lines.count() == before.invoice_items.count() + sums
