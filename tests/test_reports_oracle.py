"""Every report against its reference SQL in DuckDB, at two scales and on odd rows."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tillroll import jobs
from tillroll.operators import repair
from tillroll.plans import (
    baskets,
    bridge,
    customers,
    descriptions,
    home_country,
    migration,
    overlap,
    overview,
    pricing,
    rfm,
    sales,
    waiting,
)
from tillroll.streaming import dormant

REPORTS = [
    ("table_row_counts", overview.TABLE_ROW_COUNTS_SQL, False),
    ("date_range", overview.DATE_RANGE_SQL, False),
    ("cancellation_share", overview.CANCELLATION_SHARE_SQL, False),
    ("guest_share", overview.GUEST_SHARE_SQL, False),
    ("top_countries_by_invoices", overview.TOP_COUNTRIES_BY_INVOICES_SQL, True),
    ("top_products_by_quantity", overview.TOP_PRODUCTS_BY_QUANTITY_SQL, True),
    ("top_products_by_revenue", overview.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    ("monthly_order_trend", overview.MONTHLY_ORDER_TREND_SQL, True),
    ("products_above_average_price", overview.PRODUCTS_ABOVE_AVERAGE_PRICE_SQL, True),
    ("frequent_customers", overview.FREQUENT_CUSTOMERS_SQL, True),
    ("revenue_summary", sales.REVENUE_SUMMARY_SQL, False),
    ("monthly_revenue", sales.MONTHLY_REVENUE_SQL, True),
    ("monthly_growth", sales.MONTHLY_GROWTH_SQL, True),
    ("revenue_by_country", sales.REVENUE_BY_COUNTRY_SQL, True),
    ("revenue_by_weekday", sales.REVENUE_BY_WEEKDAY_SQL, True),
    ("revenue_by_hour", sales.REVENUE_BY_HOUR_SQL, True),
    ("cancellation_rate_by_country", sales.CANCELLATION_RATE_BY_COUNTRY_SQL, True),
    ("quarterly_revenue", sales.QUARTERLY_REVENUE_SQL, True),
    ("sales_by_invoice", sales.SALES_BY_INVOICE_SQL, False),
    ("monthly_revenue_by_country", sales.MONTHLY_REVENUE_BY_COUNTRY_SQL, True),
    ("product_return_summary", sales.PRODUCT_RETURN_SUMMARY_SQL, False),
    ("basket_size_distribution", sales.BASKET_SIZE_DISTRIBUTION_SQL, True),
    ("new_customers_by_month", customers.NEW_CUSTOMERS_BY_MONTH_SQL, True),
    ("purchase_frequency", customers.PURCHASE_FREQUENCY_SQL, True),
    ("top_customers_by_ltv", customers.TOP_CUSTOMERS_BY_LTV_SQL, True),
    ("order_gap_stats", customers.ORDER_GAP_STATS_SQL, False),
    ("repeat_purchase_interval_by_segment", customers.REPEAT_PURCHASE_INTERVAL_BY_SEGMENT_SQL, True),
    ("cohort_retention", customers.COHORT_RETENTION_SQL, True),
    ("rank_customers_by_ltv", customers.RANK_CUSTOMERS_BY_LTV_SQL, False),
    ("revenue_concentration", customers.REVENUE_CONCENTRATION_SQL, False),
    ("customer_profile", customers.CUSTOMER_PROFILE_SQL, False),
    ("multi_country_customers", customers.MULTI_COUNTRY_CUSTOMERS_SQL, False),
    ("rfm_values", rfm.RFM_VALUES_SQL, True),
    ("rfm_scores", rfm.RFM_SCORES_SQL, False),
    ("rfm_segments", rfm.RFM_SEGMENTS_SQL, True),
    ("rfm_segment_summary", rfm.RFM_SEGMENT_SUMMARY_SQL, True),
    ("customer_value_migration", migration.CUSTOMER_VALUE_MIGRATION_SQL, True),
    ("products_bought_together", baskets.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    ("time_to_next_order", waiting.TIME_TO_NEXT_ORDER_SQL, False),
    ("customer_revenue_bridge", bridge.CUSTOMER_REVENUE_BRIDGE_SQL, False),
    ("price_response", pricing.PRICE_RESPONSE_SQL, False),
    ("similar_descriptions", descriptions.SIMILAR_DESCRIPTIONS_SQL, False),
    ("customer_country_history", home_country.CUSTOMER_COUNTRY_HISTORY_SQL, False),
    ("customer_overlap", overlap.CUSTOMER_OVERLAP_SQL, False),  # exact at this size
    ("dormant_customer_alerts", dormant.DORMANT_CUSTOMER_ALERTS_SQL, False),
    ("reconcile_retail_feed", repair.RECONCILE_RETAIL_FEED_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("name,sql,ordered", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_matches_reference_sql(spark, data_dir, scale, name, sql, ordered):
    root = f"{data_dir}/{scale}"
    assert_same(getattr(jobs, name)(spark, root), root, sql, ordered)
