"""The purchase model against customers whose behaviour is made up, and against a held-out half-year."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.operators.populations import sales_by_invoice
from tillroll.plans.lifetime import expected_customer_value, expected_periods, fit_purchases, likelihood
from tillroll.schema import RetailTables, read_tables


def test_model_learns_planted_behaviour_and_counts_future_orders():
    rng, n = np.random.default_rng(1), 40_000
    buys, leaves, known = rng.beta(1.2, 2.5, n), rng.beta(1.0, 8.0, n), rng.integers(0, 14, n)
    again, latest, coming, stays = np.zeros(n, int), np.zeros(n, int), np.zeros(n), np.ones(n, bool)
    for period in range(1, 20):
        stays &= rng.random(n) >= leaves
        ordered = stays & (rng.random(n) < buys)
        again += ordered & (period <= known)
        latest = np.where(ordered & (period <= known), period, latest)
        coming += ordered & (period > known) & (period <= known + 6)
    history, customers = np.unique([again, latest, known], axis=1, return_counts=True)
    parameters = fit_purchases(*history, customers.astype(float))
    assert parameters == pytest.approx([1.2, 2.5, 1.0, 8.0], rel=0.15)
    assert expected_periods(parameters, *history, 6) @ customers == pytest.approx(coming.sum(), rel=0.03)


def test_probabilities_of_all_histories_sum_to_one():
    # After n periods: x later ones with orders, the latest at l; C(l - 1, x - 1) orders of events are alike.
    n, ways = 6, {(0, 0): 1}
    for bits in range(1, 2**n):
        key = (bits.bit_count(), bits.bit_length())
        ways[key] = ways.get(key, 0) + 1
    again, latest = np.array(list(ways)).T
    each = likelihood(np.array([0.7, 1.9, 0.8, 3.0]), again, latest, np.full(len(ways), n))
    assert each @ np.array(list(ways.values())) == pytest.approx(1)


def test_a_held_out_half_year(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.1")
    before = RetailTables(invoices=t.invoices.where("invoice_date < '2010-06-04'"), invoice_items=t.invoice_items)
    expected = expected_customer_value(before)
    later = sales_by_invoice(t).where("invoice_date between '2010-06-04' and '2010-12-01'").groupBy("customer_id").count()
    sums = expected.join(later, "customer_id", "left").fillna(0, ["count"])
    made, real, fit = sums.agg(F.sum("expected_orders"), F.sum("count"), F.corr("expected_orders", "count")).first()
    # The shop grew by about half in that time, which the model does not foresee.
    assert fit > 0.9 and 0.55 < made / real < 1.1


def test_no_sales(spark, data_dir):
    t = read_tables(spark, f"{data_dir}/sf0.001")
    assert expected_customer_value(RetailTables(invoices=t.invoices, invoice_items=t.invoice_items.limit(0))).count() == 0
