"""Exports with line breaks inside fields, many part files, and numbers too large to store.

The lines are made up for the tests.
"""

from __future__ import annotations

import pytest

from tillroll.operators.clean import standardize_raw, valid_lines
from tillroll.operators.normalize import build_invoice_items
from tillroll.schema import RAW_LINES
from tillroll.sources.raw_csv import CSV_HEADER, read_raw_csv, write_raw_csv


def line(seq: int, **fields) -> tuple:
    values = dict(
        invoice="1", stock_code="A", description="MUG", quantity="1", invoice_date="2011-01-01 10:00:00",
        price="1.00", customer_id="5.0", country="Spain",
    )
    return (seq, *(values | fields).values())


def test_line_breaks_inside_fields_survive(spark, scratch_dir):
    texts = ["two\nlines", "two\r\nlines", 'a "quoted"\nline', "plain"]
    raw = standardize_raw(spark.createDataFrame([line(i, description=d) for i, d in enumerate(texts)], RAW_LINES))
    write_raw_csv(raw, f"{scratch_dir}/export")
    back = read_raw_csv(spark, f"{scratch_dir}/export", multiline=True).orderBy("line_seq").collect()
    assert [r["description"] for r in back] == texts
    assert {r["country"] for r in back} == {"Spain"}
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_csv(spark, f"{scratch_dir}/export").collect()


def test_part_files_are_read_in_number_order(spark, tmp_path):
    for part in (99999, 100000, 5):
        rows = [",".join(CSV_HEADER), f"{part},A,MUG,1,2011-01-01 10:00:00,1.00,5.0,Spain"]
        (tmp_path / f"part-{part:05d}-x.csv").write_text("\n".join(rows) + "\n", encoding="utf-8")
    rows = read_raw_csv(spark, str(tmp_path)).orderBy("line_seq").collect()
    assert [r["invoice_no"] for r in rows] == ["5", "99999", "100000"]


def test_numbers_too_large_to_store_become_null(spark):
    lines = [line(1, quantity="3000000000"), line(2, price="1000000000"), line(3)]
    raw = standardize_raw(spark.createDataFrame(lines, RAW_LINES))
    items = build_invoice_items(valid_lines(raw)).orderBy("item_id").collect()
    assert [r["quantity"] for r in items] == [None, 1, 1]
    assert [r["unit_price"] is None for r in items] == [False, True, False]
    assert [r["line_total"] is None for r in items] == [True, True, False]
