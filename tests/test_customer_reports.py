"""Reports on customers' orders over time, against hand-worked examples and exhaustive search."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import pytest

from tillroll.operators.spelling import similar_texts
from tillroll.plans.pricing import price_response
from tillroll.plans.sequences import purchase_days, purchase_sequences
from tillroll.plans.waiting import time_to_next_order
from tillroll.schema import INVOICE_ITEMS, INVOICES, PRODUCTS, RetailTables, read_tables


def _day(n):
    return dt.datetime(2020, 1, 1, 9) + dt.timedelta(n)


def test_open_waits_count_as_long_as_they_last(spark):
    # Made-up orders: waits of 1 and 3 days ended, those of days 4 and 2 are open for 0 and 2.
    orders = [("a", 1, 0), ("b", 1, 1), ("c", 1, 4), ("d", 2, 2), ("e", 1, 1)]
    invoices = spark.createDataFrame([(no, c, 1, _day(n), 0) for no, c, n in orders], INVOICES)
    rows = [tuple(r) for r in time_to_next_order(RetailTables(invoices=invoices)).orderBy("days").collect()]
    assert rows == [(1, 3, 1, pytest.approx(100 / 3)), (3, 1, 1, pytest.approx(100))]


def test_price_response_finds_a_planted_elasticity(spark):
    lines = [(0, "1", code, None, round(1000 * price**slope), price, None)
             for code, slope in (("half", -1), ("Flat", 0), ("steep", -2)) for price in (1, 2, 4, 5)]
    t = RetailTables(
        products=spark.createDataFrame([(c, None, 1) for c in ("half", "FLAT", "steep")], PRODUCTS),
        invoices=spark.createDataFrame([("1", None, 1, _day(0), 0)], INVOICES),
        invoice_items=spark.createDataFrame(lines, "item_id int, invoice_no string, stock_code string, description string, quantity int, unit_price int, line_total int"),
    )
    got = {r.stock_code: (float(r.elasticity), r.r2 and float(r.r2)) for r in price_response(t).collect()}
    assert got == {"half": (-1, 1), "Flat": (0, None), "steep": (pytest.approx(-2, abs=0.01), pytest.approx(1, abs=0.001))}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_similar_texts_equal_all_pairs(spark, most):
    rng = random.Random(most)
    texts = sorted({"".join(rng.choices("ab é", k=rng.randrange(9))) for _ in range(150)} | {"", "\U0001f600x", "x\U0001f600"})
    table = spark.createDataFrame([*((t,) for t in texts), (None,)], "t string")
    got = {(frozenset((r.a, r.b)), r.edits) for r in similar_texts(table, "t", most).collect()}
    expected = {(frozenset((a, b)), _edits(a, b)) for a, b in product(texts, texts) if a < b and _edits(a, b) <= most}
    assert got == expected


def test_purchase_sequences_equal_trying_every_one(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    customers: dict = {}
    for r in purchase_days(t).collect():
        customers.setdefault(r.customer_id, {})[r.stock_code] = r.days

    def followers(sequence):
        found = 0
        for days in customers.values():
            end = dt.date.min
            for code in sequence:
                end = next((day for day in days.get(code, ()) if day > end), None)
                if end is None:
                    break
            found += end is not None
        return found

    least = 0.6 * len(customers)
    codes = {code for days in customers.values() for code in days}
    single = [(code,) for code in codes if followers((code,)) >= least]
    expected, growing = {}, single
    while growing:
        growing = [(*s, code) for s in growing for (code,) in single if followers((*s, code)) >= least]
        expected |= {" > ".join(s): (followers(s), followers(s[:-1])) for s in growing}
    got = {r.sequence: r for r in purchase_sequences(t, min_pct=60).collect()}
    assert expected and {s: r.customers for s, r in got.items()} == {s: n for s, (n, _) in expected.items()}
    for s, (n, of) in expected.items():
        assert float(got[s].confidence_pct) == pytest.approx(100 * n / of, abs=0.0051)


def test_no_lines_give_no_sequences(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    nothing = RetailTables(products=t.products, invoices=t.invoices, invoice_items=t.invoice_items.limit(0))
    assert purchase_sequences(nothing).count() == 0
    assert price_response(nothing).count() == 0


def test_similar_texts_are_never_gathered_for_a_broadcast(spark, capsys):
    # Made-up descriptions; Spark takes a table this small for one that fits everywhere.
    texts = spark.createDataFrame([("RED MUG",), ("RED MUGS",), ("BLUE BOWL",)], "text string")
    pairs = similar_texts(texts, "text", 2)
    assert [tuple(r) for r in pairs.collect()] == [("RED MUG", "RED MUGS", 1)]
    pairs.explain()
    assert "Broadcast" not in capsys.readouterr().out
