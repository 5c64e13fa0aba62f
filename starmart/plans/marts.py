"""Reporting marts over the star schema.

Every mart filters the fact to qualifying orders (status exactly
``completed`` and a true price flag), aggregates by its grain first and joins
the dimension afterwards: the dimension key is unique, so the join cannot
change the sums, and the join then sees one row per product or customer
instead of one per order. Money is summed as integer cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import (cents, cents_to_money, is_qualifying, mean_cents,
                                percent_change)
from starmart.operators.ranking import materialize, ntile, rank_desc

# Rows in the rolling revenue window (the current row and the six before it).
ROLLING_ROWS = 7
# Spend buckets of the lifetime-value mart and their labels, highest spend first.
LTV_BUCKETS = 4
SEGMENT_LABELS = {1: "VIP", 2: "Loyal", 3: "Occasional", 4: "At Risk"}


def qualifying_orders(fact: DataFrame) -> DataFrame:
    """Fact rows that count as revenue."""
    return fact.where(is_qualifying())


def daily_revenue_base(fact: DataFrame) -> DataFrame:
    """Per order_date with a qualifying order: orders, customers, cents and units."""
    return (qualifying_orders(fact).where(F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 F.sum(cents("total_price")).alias("revenue_cents"),
                 F.sum("quantity").alias("units_sold")))


def daily_revenue_from_base(base: DataFrame) -> DataFrame:
    """Add the mean order, rolling revenue and growth to per-day totals.

    The rolling sum and the lag run over the whole date order in one window
    partition; there is one row per day, so it stays small at any volume.
    """
    w = Window.orderBy("order_date")
    rolling = F.sum("revenue_cents").over(w.rowsBetween(-(ROLLING_ROWS - 1), 0))
    previous = F.lag("revenue_cents").over(w)
    return base.select(
        "order_date", F.col("total_orders").cast("long").alias("total_orders"),
        F.col("unique_customers").cast("long").alias("unique_customers"),
        cents_to_money("revenue_cents").alias("gross_revenue"),
        cents_to_money(mean_cents(F.col("revenue_cents"), F.col("total_orders")))
        .alias("avg_order_value"),
        F.col("units_sold").cast("long").alias("units_sold"),
        cents_to_money(rolling).alias("revenue_7d_rolling"),
        percent_change(F.col("revenue_cents"), previous).alias("revenue_dod_pct"))


# Row order of each stored mart.
DAILY_ORDER = ["order_date"]
TOP_PRODUCTS_ORDER = ["revenue_rank", "product_id"]


def customer_ltv_order() -> list:
    """Row order of the stored lifetime-value mart: highest value first."""
    return [F.col("lifetime_value").desc_nulls_first(), F.col("customer_id")]


def build_mart_daily_revenue(fact: DataFrame) -> DataFrame:
    """Per day: orders, customers, revenue, mean order, units, 7-row rolling revenue, growth.

    Rows are unordered here; the stored mart is written in date order.
    """
    return daily_revenue_from_base(daily_revenue_base(fact))


def product_sales(fact: DataFrame) -> DataFrame:
    """Per product with a qualifying order (null dates included): raw sales figures."""
    return (qualifying_orders(fact).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("quantity").alias("units_sold"),
                 F.sum(cents("total_price")).alias("revenue_cents"),
                 F.sum(cents("unit_price")).alias("price_cents"),
                 F.count("unit_price").alias("priced_orders"),
                 F.count_distinct("customer_id").alias("unique_buyers")))


def build_mart_top_products(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per sold catalogue product: sales, mean price, buyers and three ranks (unordered)."""
    return rank_products(product_figures(fact, dim_products))


def product_figures(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """The product mart's columns that depend on one product only."""
    sales = product_sales(fact).join(
        dim_products.select("product_id", "product_name", "category", "supplier"),
        "product_id", "inner")
    return sales.select(
        "product_id", "product_name", "category", "supplier",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("units_sold").cast("long").alias("units_sold"),
        cents_to_money("revenue_cents").alias("gross_revenue"),
        cents_to_money(mean_cents(F.col("price_cents"), F.col("priced_orders")))
        .alias("avg_selling_price"),
        F.col("unique_buyers").cast("long").alias("unique_buyers"))


def rank_products(figures: DataFrame) -> DataFrame:
    """The product mart from its products' figures."""
    # One row per product: stored once, then ranked (by one task when small).
    ranked = rank_desc(materialize(figures), "gross_revenue", "revenue_rank")
    ranked = rank_desc(ranked, "units_sold", "volume_rank")
    return rank_desc(ranked, "gross_revenue", "category_rank", partition_by=["category"])


def customer_sales(fact: DataFrame) -> DataFrame:
    """Per customer id with a qualifying order: orders, cents, first and last date."""
    return (qualifying_orders(fact).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum(cents("total_price")).alias("revenue_cents"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def segment_label(bucket) -> F.Column:
    """Label of a spend bucket; anything outside 1-4 is null."""
    expr = None
    for number, label in SEGMENT_LABELS.items():
        expr = (F.when(bucket == number, F.lit(label)) if expr is None
                else expr.when(bucket == number, F.lit(label)))
    return expr


def build_mart_customer_ltv(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buying customer: orders, spend, mean order, dates, span, quartile and segment.

    Rows are unordered here; the stored mart is written by lifetime value.
    """
    return grade_customers(customer_figures(fact, dim_customers))


def customer_figures(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """The lifetime-value mart's columns that depend on one customer only."""
    ltv = customer_sales(fact).join(
        dim_customers.select("customer_id", "full_name", "email", "address_state",
                             "customer_since"),
        "customer_id", "inner")
    return ltv.select(
        "customer_id", "full_name", "email", "address_state", "customer_since",
        F.col("total_orders").cast("long").alias("total_orders"),
        cents_to_money("revenue_cents").alias("lifetime_value"),
        cents_to_money(mean_cents(F.col("revenue_cents"), F.col("total_orders")))
        .alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("int").alias("active_days"))


def grade_customers(figures: DataFrame) -> DataFrame:
    """The lifetime-value mart from its customers' figures."""
    ltv = ntile(materialize(figures), LTV_BUCKETS, [F.col("lifetime_value").desc_nulls_first(),
                                   F.col("customer_id").asc()], "ltv_quartile")
    return ltv.select(*[c for c in ltv.columns if c != "ltv_quartile"],
                      segment_label(F.col("ltv_quartile")).alias("customer_segment"),
                      "ltv_quartile")


# Reference SQL for the marts (DuckDB dialect), built on the model SQL.
# Money is summed in integer cents; means round half away from zero.
def with_models(body: str) -> str:
    from starmart.plans.models import DIM_CUSTOMERS_SQL, DIM_PRODUCTS_SQL, FACT_ORDERS_SQL
    return (f"WITH fact_orders AS ({FACT_ORDERS_SQL}),\n"
            f"dim_customers AS ({DIM_CUSTOMERS_SQL}),\n"
            f"dim_products AS ({DIM_PRODUCTS_SQL}),\n"
            "qualifying AS (SELECT * FROM fact_orders\n"
            "               WHERE status = 'completed' AND price_is_valid)\n" + body)


MONEY_SQL = "CAST(CAST({c} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"
MEAN_SQL = "(sign({s}) * sign({n}) * ((2 * abs({s}) + abs({n})) // (2 * abs({n}))))"

DAILY_REVENUE_BODY = f"""
, daily AS (
  SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
         sum(CAST(round(total_price * 100) AS BIGINT)) AS cents, sum(quantity) AS units_sold
  FROM qualifying WHERE order_date IS NOT NULL GROUP BY order_date),
w AS (
  SELECT *, sum(cents) OVER (ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS roll,
         lag(cents) OVER (ORDER BY order_date) AS prev
  FROM daily)
SELECT order_date, total_orders, unique_customers,
       {MONEY_SQL.format(c='cents')} AS gross_revenue,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='cents', n='total_orders'))} AS avg_order_value,
       CAST(units_sold AS BIGINT) AS units_sold,
       {MONEY_SQL.format(c='roll')} AS revenue_7d_rolling,
       CASE WHEN prev <> 0 THEN {MONEY_SQL.format(
           c=MEAN_SQL.format(s='(CAST(cents AS HUGEINT) - prev) * 10000', n='prev'))} END
         AS revenue_dod_pct
FROM w
"""
MART_DAILY_REVENUE_SQL = with_models(DAILY_REVENUE_BODY)

TOP_PRODUCTS_BODY = f"""
, sales AS (
  SELECT product_id, count(*) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
         sum(CAST(round(total_price * 100) AS BIGINT)) AS cents,
         sum(CAST(round(unit_price * 100) AS BIGINT)) AS price_cents, count(unit_price) AS priced,
         count(DISTINCT customer_id) AS unique_buyers
  FROM qualifying GROUP BY product_id),
j AS (SELECT s.*, d.product_name, d.category, d.supplier
      FROM sales s JOIN dim_products d USING (product_id))
SELECT product_id, product_name, category, supplier, total_orders, units_sold,
       {MONEY_SQL.format(c='cents')} AS gross_revenue,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='price_cents', n='priced'))} AS avg_selling_price,
       unique_buyers,
       rank() OVER (ORDER BY cents DESC NULLS FIRST) AS revenue_rank,
       rank() OVER (ORDER BY units_sold DESC NULLS FIRST) AS volume_rank,
       rank() OVER (PARTITION BY category ORDER BY cents DESC NULLS FIRST) AS category_rank
FROM j
"""
MART_TOP_PRODUCTS_SQL = with_models(TOP_PRODUCTS_BODY)

CUSTOMER_LTV_BODY = f"""
, sales AS (
  SELECT customer_id, count(*) AS total_orders,
         sum(CAST(round(total_price * 100) AS BIGINT)) AS cents,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM qualifying WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT s.*, d.full_name, d.email, d.address_state, d.customer_since,
             ntile(4) OVER (ORDER BY s.cents DESC NULLS FIRST, s.customer_id ASC) AS q
      FROM sales s JOIN dim_customers d USING (customer_id))
SELECT customer_id, full_name, email, address_state, customer_since, total_orders,
       {MONEY_SQL.format(c='cents')} AS lifetime_value,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='cents', n='total_orders'))} AS avg_order_value,
       first_order_date, last_order_date,
       CAST(last_order_date - first_order_date AS INTEGER) AS active_days,
       CASE q WHEN 1 THEN 'VIP' WHEN 2 THEN 'Loyal' WHEN 3 THEN 'Occasional'
              WHEN 4 THEN 'At Risk' END AS customer_segment,
       CAST(q AS INTEGER) AS ltv_quartile
FROM j
"""
MART_CUSTOMER_LTV_SQL = with_models(CUSTOMER_LTV_BODY)
