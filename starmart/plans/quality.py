"""The three check suites run between the warehouse layers.

Each suite returns its report rows in a fixed order and evaluates every
check, even after a failure; :func:`starmart.operators.checks.gate` turns a
report into a pass or a :class:`DataQualityError`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.checks import (Check, duplicate_key_count, negative_count,
                                       null_count, orphan_count, report, row_count)


def staging_checks(spark: SparkSession, order_feed: DataFrame, customer_feed: DataFrame,
                   catalog_sheets: DataFrame) -> DataFrame:
    """Staged tables have rows; order and customer ids are not repeated across rows."""
    return report(spark, "staging", [
        Check("stg_orders_rows", order_feed, row_count(), expect_zero=False),
        Check("stg_customers_rows", customer_feed, row_count(), expect_zero=False),
        Check("stg_products_rows", catalog_sheets, row_count(), expect_zero=False),
        ("stg_orders_duplicate_keys", duplicate_key_count(order_feed, "order_id"), True),
        ("stg_customers_duplicate_keys", duplicate_key_count(customer_feed, "customer_id"), True),
    ])


def model_checks(spark: SparkSession, dim_customers: DataFrame, dim_products: DataFrame,
                 fact_orders: DataFrame) -> DataFrame:
    """Models have rows; no orphan customers or products; no null order dates."""
    return report(spark, "models", [
        Check("dim_customers_rows", dim_customers, row_count(), expect_zero=False),
        Check("dim_products_rows", dim_products, row_count(), expect_zero=False),
        Check("fact_orders_rows", fact_orders, row_count(), expect_zero=False),
        ("fact_orphan_customers", orphan_count(fact_orders, dim_customers, "customer_id"), True),
        ("fact_orphan_products", orphan_count(fact_orders, dim_products, "product_id"), True),
        Check("fact_null_order_dates", fact_orders, null_count("order_date")),
    ])


def mart_checks(spark: SparkSession, daily: DataFrame, products: DataFrame,
                customers: DataFrame) -> DataFrame:
    """Marts have rows; no day or customer has negative revenue."""
    return report(spark, "marts", [
        Check("mart_daily_revenue_rows", daily, row_count(), expect_zero=False),
        Check("mart_top_products_rows", products, row_count(), expect_zero=False),
        Check("mart_customer_ltv_rows", customers, row_count(), expect_zero=False),
        Check("daily_negative_revenue", daily, negative_count("gross_revenue")),
        Check("customer_negative_ltv", customers, negative_count("lifetime_value")),
    ])


# Reference SQL for the three suites (DuckDB dialect); tests compare with it.
def _models_cte() -> str:
    from starmart.plans.models import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_ORDERS_SQL
    return (f"WITH fact_orders AS ({FACT_ORDERS_SQL}),\n"
            f"dim_customers AS ({DIM_CUSTOMERS_SQL}),\n"
            f"dim_products AS ({DIM_PRODUCTS_SQL})\n")


STAGING_CHECKS_SQL = """
WITH m AS (
  SELECT 1 AS position, 'stg_orders_rows' AS "check", (SELECT count(*) FROM order_feed) AS observed, false AS z
  UNION ALL SELECT 2, 'stg_customers_rows', (SELECT count(*) FROM customer_feed), false
  UNION ALL SELECT 3, 'stg_products_rows', (SELECT count(*) FROM catalog_sheets), false
  UNION ALL SELECT 4, 'stg_orders_duplicate_keys',
    (SELECT count(*) FROM (SELECT order_id FROM order_feed GROUP BY order_id HAVING count(*) > 1)), true
  UNION ALL SELECT 5, 'stg_customers_duplicate_keys',
    (SELECT count(*) FROM (SELECT customer_id FROM customer_feed GROUP BY customer_id
                           HAVING count(*) > 1)), true)
SELECT 'staging' AS layer, CAST(position AS INTEGER) AS position, "check",
       CAST(observed AS BIGINT) AS observed,
       CASE WHEN z THEN observed = 0 ELSE observed > 0 END AS passed
FROM m
"""


def _model_checks_sql() -> str:
    return _models_cte() + """
, m AS (
  SELECT 1 AS position, 'dim_customers_rows' AS "check", (SELECT count(*) FROM dim_customers) AS observed, false AS z
  UNION ALL SELECT 2, 'dim_products_rows', (SELECT count(*) FROM dim_products), false
  UNION ALL SELECT 3, 'fact_orders_rows', (SELECT count(*) FROM fact_orders), false
  UNION ALL SELECT 4, 'fact_orphan_customers',
    (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
       (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)), true
  UNION ALL SELECT 5, 'fact_orphan_products',
    (SELECT count(*) FROM fact_orders f WHERE NOT EXISTS
       (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)), true
  UNION ALL SELECT 6, 'fact_null_order_dates',
    (SELECT count(*) FROM fact_orders WHERE order_date IS NULL), true)
SELECT 'models' AS layer, CAST(position AS INTEGER) AS position, "check",
       CAST(observed AS BIGINT) AS observed,
       CASE WHEN z THEN observed = 0 ELSE observed > 0 END AS passed
FROM m
"""


def _mart_checks_sql() -> str:
    from starmart.plans.marts import (CUSTOMER_LTV_BODY, DAILY_REVENUE_BODY,
                                      TOP_PRODUCTS_BODY, with_models)

    def count_of(body: str, where: str = "") -> str:
        return f"(SELECT count(*) FROM ({with_models(body)}) {where})"
    return f"""
WITH m AS (
  SELECT 1 AS position, 'mart_daily_revenue_rows' AS "check", {count_of(DAILY_REVENUE_BODY)} AS observed, false AS z
  UNION ALL SELECT 2, 'mart_top_products_rows', {count_of(TOP_PRODUCTS_BODY)}, false
  UNION ALL SELECT 3, 'mart_customer_ltv_rows', {count_of(CUSTOMER_LTV_BODY)}, false
  UNION ALL SELECT 4, 'daily_negative_revenue', {count_of(DAILY_REVENUE_BODY, 'WHERE gross_revenue < 0')}, true
  UNION ALL SELECT 5, 'customer_negative_ltv', {count_of(CUSTOMER_LTV_BODY, 'WHERE lifetime_value < 0')}, true)
SELECT 'marts' AS layer, CAST(position AS INTEGER) AS position, "check",
       CAST(observed AS BIGINT) AS observed,
       CASE WHEN z THEN observed = 0 ELSE observed > 0 END AS passed
FROM m
"""


MODEL_CHECKS_SQL = _model_checks_sql()
MART_CHECKS_SQL = _mart_checks_sql()
