"""Reports on empty tables, every RFM score triple, and purchase-frequency bounds."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from tillroll.plans import customers, overview, rfm, sales
from tillroll.schema import TABLE_SCHEMAS, RetailTables


def _empty(spark) -> RetailTables:
    return RetailTables(**{n: spark.createDataFrame([], s) for n, s in TABLE_SCHEMAS.items()})


def test_empty_warehouse(spark):
    t = _empty(spark)
    assert sorted(map(tuple, overview.table_row_counts(t).collect())) == [
        ("countries", 0), ("customers", 0), ("invoice_items", 0), ("invoices", 0), ("products", 0)
    ]
    assert tuple(overview.date_range(t).first()) == (None, None, None)
    assert tuple(sales.revenue_summary(t).first()) == (0, 0, None, None, None)
    assert tuple(customers.order_gap_stats(t).first()) == (None, None, None, 0)
    for report in (overview.cancellation_share, sales.monthly_revenue, customers.cohort_retention,
                   rfm.rfm_segment_summary, customers.revenue_concentration):
        assert report(t).count() == 0


def test_segment_rules_cover_all_score_triples(spark):
    grid = spark.createDataFrame(list(product(range(1, 6), repeat=3)), "r_score int, f_score int, m_score int")
    counts = {r[0]: r[1] for r in grid.groupBy(rfm.segment_label().alias("s")).count().collect()}
    assert counts == {
        "Champions": 8, "Loyal Customers": 37, "Recent Customers": 20, "Potential Loyalists": 6,
        "At Risk": 8, "Cant Lose Them": 22, "Lost": 8, "Need Attention": 16,
    }


def test_purchase_frequency_bucket_bounds(spark):
    counts = [1, 2, 5, 6, 10, 11, 20, 21]
    rows = []
    for cid, n in enumerate(counts, start=1):
        rows += [(f"{cid}-{i}", cid, 1, None, 0) for i in range(n)]
    invoices = spark.createDataFrame(rows, "invoice_no string, customer_id long, country_id int, invoice_date timestamp_ntz, is_cancelled int")
    invoices = invoices.withColumn("invoice_date", F.lit("2011-01-01 10:00:00").cast("timestamp_ntz"))
    t = _empty(spark)
    t = RetailTables(countries=t.countries, customers=t.customers, products=t.products,
                     invoices=invoices, invoice_items=t.invoice_items)
    got = [(r["segment"], r["customers"]) for r in customers.purchase_frequency(t).collect()]
    assert got == [("1 order (one-time)", 1), ("2-5 orders", 2), ("6-10 orders", 2), ("11+ orders", 3)]
