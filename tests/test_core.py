"""Star schema, marts and check suites against reference SQL on the sample tables."""

import pytest

from starmart import jobs
from starmart.plans import marts, models, quality
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (jobs.build_fact_orders, models.FACT_ORDERS_SQL),
    (jobs.build_dim_customers, models.DIM_CUSTOMERS_SQL),
    (jobs.build_dim_products, models.DIM_PRODUCTS_SQL),
    (jobs.build_mart_daily_revenue, marts.MART_DAILY_REVENUE_SQL),
    (jobs.build_mart_top_products, marts.MART_TOP_PRODUCTS_SQL),
    (jobs.build_mart_customer_ltv, marts.MART_CUSTOMER_LTV_SQL),
    (jobs.staging_checks, quality.STAGING_CHECKS_SQL),
    (jobs.model_checks, quality.MODEL_CHECKS_SQL),
    (jobs.mart_checks, quality.MART_CHECKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    path = sf_dir(folder)
    assert assert_same_rows(job(spark, path), path, sql) > 0
