"""Cleaning and table building against reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tillroll import jobs
from tillroll.operators import clean, normalize

BUILDERS = [
    ("coerce_types", clean.COERCE_TYPES_SQL),
    ("drop_invalid_lines", clean.DROP_INVALID_LINES_SQL),
    ("parse_customer_ids", clean.PARSE_CUSTOMER_IDS_SQL),
    ("add_line_total", clean.ADD_LINE_TOTAL_SQL),
    ("flag_cancellations", clean.FLAG_CANCELLATIONS_SQL),
    ("build_countries", normalize.BUILD_COUNTRIES_SQL),
    ("build_customers", normalize.BUILD_CUSTOMERS_SQL),
    ("build_products", normalize.BUILD_PRODUCTS_SQL),
    ("build_invoices", normalize.BUILD_INVOICES_SQL),
    ("build_invoice_items", normalize.BUILD_INVOICE_ITEMS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,sql", BUILDERS, ids=[b[0] for b in BUILDERS])
def test_builder_matches_reference_sql(spark, data_dir, scale, name, sql):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, root), root, sql)
