"""Every report job against its reference SQL, on a sample and on the odd-rows copy."""

import pytest

from starmart import jobs
from starmart.plans import audits, catalog, cross_selling, cube, customers, history, pricing, reach, restatements, sales
from tests.conftest import assert_same_rows, sf_dir

REPORTS = {
    sales: ["revenue_by_month", "revenue_by_category_month", "revenue_by_state",
            "revenue_by_supplier", "status_mix_daily", "return_rate_by_product",
            "return_rate_by_category", "top10_products_per_category", "product_abc_classes",
            "product_rolling_7d_units", "order_vs_catalog_price_gap", "order_value_percentiles",
            "daily_revenue_calendar", "revenue_anomaly_days", "mart_revenue_reconciliation"],
    customers: ["new_vs_returning_daily", "customer_cohort_retention", "customer_order_gaps",
                "customer_rfm_scores", "segment_summary", "customer_days_to_first_order",
                "email_domain_revenue", "customer_email_duplicates", "ltv_by_signup_month"],
    catalog: ["eu_us_price_gap", "stock_cover_days", "inventory_value_by_supplier"],
    audits: ["orphan_rows_report", "duplicate_keys_report", "invalid_price_orders",
             "column_null_profile", "status_value_audit", "late_arrival_report",
             "table_freshness", "order_load_changes", "invalid_price_rate_daily",
             "csv_header_drift"],
    history: ["fact_orders_as_of", "order_status_transitions", "product_price_history",
              "customer_scd2_history", "fact_orders_with_versions"],
    cross_selling: ["product_cooccurrence_lift"],
    pricing: ["sales_by_price_version"],
    cube: ["sales_cube"],
    reach: ["customers_by_date_range"],
    restatements: ["revenue_restatements"],
}
CASES = [(name, getattr(module, f"{name.upper()}_SQL"))
         for module, names in REPORTS.items() for name in names]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, name, sql, folder):
    path = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, sql)
