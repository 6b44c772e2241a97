"""Reports on single lines hold only a part of a large file in one task."""

from __future__ import annotations

import pytest

from tillroll.operators import repair
from tillroll.schema import INVOICE_ITEMS, INVOICES, RetailTables


@pytest.fixture
def tables(spark):
    """Invoices 0 to 9, made up for the test: the lines of invoice 3 were loaded twice."""
    lines = [(f"{i}", f"P{j}") for i in range(10) for j in range(4)] + [("3", f"P{j}") for j in range(4)]
    items = [(i, number, code, None, 1, None, None) for i, (number, code) in enumerate(lines)]
    return RetailTables(
        invoices=spark.createDataFrame([(f"{i}", None, 1, None, 0) for i in range(10)], INVOICES),
        invoice_items=spark.createDataFrame(items, INVOICE_ITEMS),
    )


def test_only_doubtful_invoices_are_compared_line_by_line(tables, monkeypatch):
    compared, reloaded_lines = [], repair.reloaded_lines

    def watched(items):
        compared.append({r.invoice_no for r in items.collect()})
        return reloaded_lines(items)

    monkeypatch.setattr(repair, "reloaded_lines", watched)
    assert {r.item_id for r in repair.removable_lines(tables).collect()} == {40, 41, 42, 43}
    assert compared == [{"3"}]
