"""Reload repair and cancellation matching against plain row-by-row versions.

The small tables are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from tillroll.operators.repair import CONTENT, repair_stored_lines
from tillroll.plans.returns import match_cancellations
from tillroll.schema import INVOICE_ITEMS, INVOICES, RetailTables, read_table, read_tables


def small_tables(spark, headers, lines) -> RetailTables:
    """Headers (number, customer, day, cancelled) and lines (id, number, code, quantity)."""
    invoices = [(no, customer, 1, dt.datetime(2011, 1, day), flag) for no, customer, day, flag in headers]
    items = [(i, no, code, None, q, Decimal("1.00"), Decimal(q)) for i, no, code, q in lines]
    return RetailTables(
        invoices=spark.createDataFrame(invoices, INVOICES), invoice_items=spark.createDataFrame(items, INVOICE_ITEMS)
    )


def lines_to_remove(t: RetailTables) -> set[tuple]:
    known = {r["invoice_no"] for r in t.invoices.collect()}
    per_invoice, removed = defaultdict(list), set()
    for r in t.invoice_items.orderBy("item_id").collect():
        if r["invoice_no"] in known:
            per_invoice[r["invoice_no"]].append((r["item_id"], tuple(r[c] for c in CONTENT)))
        else:
            removed.add((r["item_id"], r["invoice_no"], "no invoice"))
    for no, lines in per_invoice.items():
        texts = [content for _, content in lines]
        for length in range(1, len(texts)):
            if len(texts) % length == 0 and texts == texts[:length] * (len(texts) // length):
                removed |= {(i, no, "reload") for i, _ in lines[length:]}
                break
    return removed


def units_taken_back(t: RetailTables) -> dict[tuple, int]:
    """One unit at a time: each cancelled unit takes the latest sold unit that is still open."""
    headers = {r["invoice_no"]: r for r in t.invoices.collect() if r["customer_id"] is not None}
    lines = []
    for r in t.invoice_items.collect():
        h = headers.get(r["invoice_no"])
        if h and r["unit_price"] > 0 and r["quantity"] and (r["quantity"] < 0) == (h["is_cancelled"] == 1):
            lines.append((h["invoice_date"], h["is_cancelled"], r["item_id"], h["customer_id"], r["stock_code"].upper(), r["quantity"]))
    sold, taken = defaultdict(list), defaultdict(int)
    for _, _, item, customer, code, quantity in sorted(lines):
        open_units = sold[customer, code]
        if quantity > 0:
            open_units += [item] * quantity
        for _ in range(-quantity):
            taken[item, open_units.pop() if open_units else None] += 1
    return dict(taken)


def test_only_whole_repeats_are_removed(spark, scratch_dir):
    patterns = {"1": "xyxy", "2": "xx", "3": "xxy", "4": "xyxyxyxy", "5": "xxyxxy", "6": "xyyx", "7": "x", "8": "xxxxxx"}
    text = [(no, code) for no, codes in patterns.items() for code in codes] + [("unknown", "x"), ("unknown", "x")]
    lines = [(i, no, code, 1) for i, (no, code) in enumerate(text, 1)]
    t = small_tables(spark, [(no, 5, 1, 0) for no in patterns], lines)
    removed = repair_stored_lines(t, f"{scratch_dir}/first")
    assert {tuple(r) for r in removed.collect()} == lines_to_remove(t)
    kept = read_table(spark, f"{scratch_dir}/first", "invoice_items")
    left = defaultdict(str)
    for r in kept.orderBy("item_id").collect():
        left[r["invoice_no"]] += r["stock_code"]
    assert left == {"1": "xy", "2": "x", "3": "xxy", "4": "xy", "5": "xxy", "6": "xyyx", "7": "x", "8": "x"}
    again = repair_stored_lines(RetailTables(invoices=t.invoices, invoice_items=kept), f"{scratch_dir}/second")
    assert again.count() == 0


def test_repair_of_stored_tables(spark, data_dir, scratch_dir):
    t = read_tables(spark, f"{data_dir}/sf0.01")
    removed = repair_stored_lines(t, f"{scratch_dir}/repaired")
    expected = lines_to_remove(t)
    assert {tuple(r) for r in removed.collect()} == expected and removed.count() == len(expected)
    kept = read_table(spark, f"{scratch_dir}/repaired", "invoice_items")
    assert kept.count() + len(expected) == t.invoice_items.count()


def test_cancelled_units_take_back_the_latest_open_sale(spark):
    headers = [("1", 5, 1, 0), ("2", 5, 2, 0), ("C3", 5, 3, 1), ("4", 5, 4, 0), ("C5", 5, 5, 1), ("C6", None, 5, 1)]
    lines = [(1, "1", "a", 4), (2, "2", "A", 2), (3, "C3", "a", -3), (4, "4", "a", 1), (5, "C5", "a", -9), (6, "C6", "a", -1)]
    t = small_tables(spark, headers, lines)
    got = {tuple(r) for r in match_cancellations(t).collect()}
    assert got == {(3, 2, 2), (3, 1, 1), (5, 4, 1), (5, 1, 3), (5, None, 5)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matched_cancellations_of_stored_tables(spark, data_dir, scale):
    t = read_tables(spark, f"{data_dir}/{scale}")
    rows = match_cancellations(t).collect()
    assert {(r[0], r[1]): r[2] for r in rows} == units_taken_back(t)
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
