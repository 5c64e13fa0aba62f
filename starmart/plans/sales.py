"""Sales reports over the order fact and the product dimension.

Every report aggregates to its own grain before it joins a dimension (the
dimension key is unique, so sums are unchanged); a product that takes a
large share of all orders is then one partial row per task rather than a
skewed join key. Money is summed as integer cents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money, mean_cents
from starmart.operators.ranking import cumulative_sum
from starmart.operators.selection import nearest_rank
from starmart.plans.marts import (MEAN_SQL, MONEY_SQL, TOP_PRODUCTS_BODY, qualifying_orders,
                                  with_models)

# Returned and completed orders define the return rate.
RETURNED, COMPLETED, CANCELLED = "returned", "completed", "cancelled"
# Cumulative revenue shares that close the A and B classes.
ABC_LIMITS = (0.80, 0.95)
# Top-N products kept per category.
TOP_N = 10
# Nearest-rank percentiles of order value.
PERCENTILES = (0.5, 0.9, 0.99)
# Anomaly detection: trailing window length in days and the z-score limit.
TRAILING_DAYS = 28
Z_LIMIT = 3.0


def _month(col: str = "order_date"):
    return F.trunc(F.col(col), "month")


def _dated(fact: DataFrame) -> DataFrame:
    return qualifying_orders(fact).where(F.col("order_date").isNotNull())


def _share(part, whole):
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


# --- revenue summaries -------------------------------------------------------

def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Per calendar month of qualifying orders: orders, customers, revenue, units, mean order."""
    agg = (_dated(fact).groupBy(_month().alias("month"))
           .agg(F.count(F.lit(1)).alias("total_orders"),
                F.count_distinct("customer_id").alias("unique_customers"),
                F.sum(cents("total_price")).alias("c"),
                F.sum("quantity").alias("units_sold")))
    return agg.select("month", "total_orders", "unique_customers",
                      cents_to_money("c").alias("gross_revenue"),
                      F.col("units_sold").cast("long").alias("units_sold"),
                      cents_to_money(mean_cents(F.col("c"), F.col("total_orders")))
                      .alias("avg_order_value"))


def revenue_by_category_month(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per month and category: orders, revenue, units and the category's share of the month."""
    per_product = (_dated(fact).groupBy(_month().alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_price")).alias("c"),
                        F.sum("quantity").alias("u")))
    agg = (per_product.join(dim_products.select("product_id", "category"), "product_id")
           .groupBy("month", "category")
           .agg(F.sum("n").alias("total_orders"), F.sum("c").alias("c"),
                F.sum("u").alias("units_sold")))
    month_total = F.sum("c").over(Window.partitionBy("month"))
    return agg.select("month", "category", F.col("total_orders").cast("long").alias("total_orders"),
                      cents_to_money("c").alias("gross_revenue"),
                      F.col("units_sold").cast("long").alias("units_sold"),
                      _share(F.col("c"), month_total).alias("category_share"))


def revenue_by_state(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per customer state: buying customers, orders, revenue and revenue per customer."""
    per_customer = (qualifying_orders(fact).where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_price")).alias("c")))
    agg = (per_customer.join(dim_customers.select("customer_id", "address_state"), "customer_id")
           .groupBy("address_state")
           .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("total_orders"),
                F.sum("c").alias("c")))
    return agg.select("address_state", "customers",
                      F.col("total_orders").cast("long").alias("total_orders"),
                      cents_to_money("c").alias("gross_revenue"),
                      cents_to_money(mean_cents(F.col("c"), F.col("customers")))
                      .alias("revenue_per_customer"))


def revenue_by_supplier(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per supplier: products sold, orders, units, revenue and a revenue rank.

    Suppliers are bounded by the catalogue, so the rank runs as one window.
    """
    per_product = (qualifying_orders(fact).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"),
                        F.sum(cents("total_price")).alias("c")))
    agg = (per_product.join(dim_products.select("product_id", "supplier"), "product_id")
           .groupBy("supplier")
           .agg(F.count(F.lit(1)).alias("products_sold"), F.sum("n").alias("total_orders"),
                F.sum("u").alias("units_sold"), F.sum("c").alias("c")))
    rank = F.rank().over(Window.orderBy(F.col("c").desc_nulls_first()))
    return agg.select("supplier", "products_sold",
                      F.col("total_orders").cast("long").alias("total_orders"),
                      F.col("units_sold").cast("long").alias("units_sold"),
                      cents_to_money("c").alias("gross_revenue"),
                      rank.cast("long").alias("supplier_rank"))


def status_mix_daily(fact: DataFrame) -> DataFrame:
    """Per order date and raw status: orders, stated value and share of the day's orders."""
    agg = (fact.groupBy("order_date", "status")
           .agg(F.count(F.lit(1)).alias("total_orders"), F.sum(cents("total_price")).alias("c")))
    day_total = F.sum("total_orders").over(Window.partitionBy("order_date"))
    return agg.select("order_date", "status", "total_orders",
                      cents_to_money("c").alias("stated_value"),
                      (F.col("total_orders") / day_total).cast("double").alias("share_of_day"))


# --- returns -------------------------------------------------------------------

def _status_counts(df: DataFrame):
    return [F.count_if(F.col("status") == COMPLETED).alias("completed_orders"),
            F.count_if(F.col("status") == RETURNED).alias("returned_orders")]


def _return_rate():
    delivered = F.col("completed_orders") + F.col("returned_orders")
    return F.when(delivered != 0, F.col("returned_orders") / delivered).cast("double")


def return_rate_by_product(fact: DataFrame) -> DataFrame:
    """Per product: completed, returned and cancelled orders and the return rate."""
    agg = fact.groupBy("product_id").agg(
        *_status_counts(fact), F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"))
    return agg.select("product_id", "completed_orders", "returned_orders", "cancelled_orders",
                      _return_rate().alias("return_rate"))


def return_rate_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category: completed and returned orders, return rate and returned value."""
    returned_cents = F.when(F.col("status") == RETURNED, cents("total_price"))
    per_product = fact.groupBy("product_id").agg(*_status_counts(fact),
                                                 F.sum(returned_cents).alias("rc"))
    agg = (per_product.join(dim_products.select("product_id", "category"), "product_id")
           .groupBy("category")
           .agg(F.sum("completed_orders").alias("completed_orders"),
                F.sum("returned_orders").alias("returned_orders"),
                F.coalesce(F.sum("rc"), F.lit(0)).alias("rc")))
    return agg.select("category", F.col("completed_orders").cast("long").alias("completed_orders"),
                      F.col("returned_orders").cast("long").alias("returned_orders"),
                      _return_rate().alias("return_rate"),
                      cents_to_money("rc").alias("returned_value"))


# --- product rankings ------------------------------------------------------------

def top_products_per_category(mart_top_products: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Products with a category rank within ``top_n``; ties at the cut are kept."""
    return (mart_top_products.where(F.col("category_rank") <= top_n)
            .select("category", "product_id", "product_name", "gross_revenue", "category_rank"))


def product_abc_classes(mart_top_products: DataFrame,
                        limits: tuple[float, float] = ABC_LIMITS) -> DataFrame:
    """ABC class of each sold product from its cumulative share of revenue."""
    base = mart_top_products.select(
        "product_id", "gross_revenue",
        (F.col("gross_revenue") * 100).cast("long").alias("c"))
    order = [F.col("c").desc_nulls_first(), F.col("product_id").asc()]
    cum = cumulative_sum(base, "c", order, "_cum", with_total="_sum_all")
    before = F.col("_cum") - F.coalesce(F.col("c"), F.lit(0))
    total = F.col("_sum_all")
    a_limit, b_limit = limits
    cls = (F.when(before < total * a_limit, "A")
             .when(before < total * b_limit, "B").otherwise("C"))
    return cum.select("product_id", "gross_revenue",
                      _share(F.col("_cum"), total).alias("cumulative_share"),
                      cls.alias("abc_class"))


def product_rolling_7d_units(fact: DataFrame) -> DataFrame:
    """Per product and selling day: units that day, and units and orders over 7 calendar days."""
    daily = (_dated(fact).groupBy("product_id", "order_date")
             .agg(F.sum("quantity").alias("units_sold"), F.count(F.lit(1)).alias("n")))
    day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("product_id").orderBy(day).rangeBetween(-6, 0)
    return daily.select("product_id", "order_date",
                        F.col("units_sold").cast("long").alias("units_sold"),
                        F.sum("units_sold").over(w).cast("long").alias("units_7d"),
                        F.sum("n").over(w).cast("long").alias("orders_7d"))


# --- prices ----------------------------------------------------------------------

def order_vs_catalog_price_gap(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per catalogued product: list price, orders, mean charged price, orders below and above list.

    Orders are first counted per (product, price), which the join then
    compares with the list price.
    """
    per_price = (qualifying_orders(fact).groupBy("product_id", "unit_price")
                 .agg(F.count(F.lit(1)).alias("n")))
    joined = per_price.join(
        dim_products.select("product_id", F.col("unit_price").alias("list_price")), "product_id")
    agg = joined.groupBy("product_id", "list_price").agg(
        F.sum("n").alias("total_orders"),
        F.sum(cents("unit_price") * F.col("n")).alias("pc"),
        F.sum(F.when(F.col("unit_price").isNotNull(), F.col("n"))).alias("priced"),
        F.coalesce(F.sum(F.when(F.col("unit_price") < F.col("list_price"), F.col("n"))),
                   F.lit(0)).alias("orders_below_list"),
        F.coalesce(F.sum(F.when(F.col("unit_price") > F.col("list_price"), F.col("n"))),
                   F.lit(0)).alias("orders_above_list"))
    return agg.select("product_id", "list_price",
                      F.col("total_orders").cast("long").alias("total_orders"),
                      cents_to_money(mean_cents(F.col("pc"), F.col("priced")))
                      .alias("avg_order_price"),
                      F.col("orders_below_list").cast("long").alias("orders_below_list"),
                      F.col("orders_above_list").cast("long").alias("orders_above_list"))


def order_value_percentiles(fact: DataFrame, dim_products: DataFrame,
                            percentiles: tuple[float, ...] = PERCENTILES) -> DataFrame:
    """Per category: order count and exact nearest-rank percentiles of order value.

    Orders are reduced to counts per distinct value first. Each percentile is then
    found by narrowing a range of values, so a category with most orders is never
    sorted in one task.
    """
    per_value = (qualifying_orders(fact).groupBy("product_id", "total_price")
                 .agg(F.count(F.lit(1)).alias("n")))
    values = (per_value.join(dim_products.select("product_id", "category"), "product_id")
              .groupBy("category", "total_price").agg(F.sum("n").alias("n")))
    names = {f"p{int(round(p * 100))}": p for p in percentiles}
    return (nearest_rank(values, "category", "total_price", "n", names)
            .select("category", F.col("total").cast("long").alias("total_orders"), *names))


# --- calendar series ---------------------------------------------------------------

def daily_revenue_calendar(fact: DataFrame) -> DataFrame:
    """Every date between the first and last qualifying order date, zero-filled,
    with revenue over the seven calendar days ending that date."""
    daily = (_dated(fact).groupBy("order_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_price")).alias("c")))
    bounds = daily.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("order_date"))
    filled = (calendar.join(daily, "order_date", "left")
              .select("order_date", F.coalesce("n", F.lit(0)).alias("n"),
                      F.coalesce("c", F.lit(0)).alias("c")))
    day = F.datediff(F.col("order_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day).rangeBetween(-6, 0)
    return filled.select("order_date", F.col("n").cast("long").alias("total_orders"),
                         cents_to_money("c").alias("gross_revenue"),
                         cents_to_money(F.sum("c").over(w)).alias("revenue_7d_calendar"))


def revenue_anomaly_days(fact: DataFrame, trailing_days: int = TRAILING_DAYS,
                         z_limit: float = Z_LIMIT) -> DataFrame:
    """Dates whose revenue is more than ``z_limit`` standard deviations from the
    mean of the ``trailing_days`` dates before it (zero-filled calendar)."""
    series = daily_revenue_calendar(fact).select(
        "order_date", "gross_revenue", (F.col("gross_revenue").cast("double")).alias("g"))
    w = Window.orderBy("order_date").rowsBetween(-trailing_days, -1)
    stats = series.select("order_date", "gross_revenue", "g",
                          F.count(F.lit(1)).over(w).alias("k"),
                          F.avg("g").over(w).alias("trailing_mean"),
                          F.stddev_pop("g").over(w).alias("trailing_sd"))
    z = F.when(F.col("trailing_sd") != 0,
               (F.col("g") - F.col("trailing_mean")) / F.col("trailing_sd"))
    return (stats.where(F.col("k") == trailing_days)
            .select("order_date", "gross_revenue", "trailing_mean", "trailing_sd",
                    z.alias("z_score"))
            .where(F.abs(F.col("z_score")) > z_limit))


def mart_revenue_reconciliation(fact: DataFrame, dim_products: DataFrame,
                                dim_customers: DataFrame, daily: DataFrame,
                                top_products: DataFrame, customer_ltv: DataFrame) -> DataFrame:
    """One row reconciling the fact's qualifying revenue with the totals of the three marts.

    Each mart's total plus what it leaves out must give the qualifying revenue:
    null-dated orders (daily), orders without a product row (products) and
    orders without a customer row (customers).
    """
    q = qualifying_orders(fact).select("product_id", "customer_id", "order_date",
                                       cents("total_price").alias("c"))

    def orphans(dim: DataFrame, key: str) -> DataFrame:
        return q.groupBy(key).agg(F.sum("c").alias("c")).join(dim.select(key), key, "left_anti")

    parts = {
        "qualifying_revenue": q,
        "daily_total": daily.select(cents("gross_revenue").alias("c")),
        "product_total": top_products.select(cents("gross_revenue").alias("c")),
        "customer_total": customer_ltv.select(cents("lifetime_value").alias("c")),
        "null_date_revenue": q.where(F.col("order_date").isNull()),
        "product_orphan_revenue": orphans(dim_products, "product_id"),
        "customer_orphan_revenue": orphans(dim_customers, "customer_id"),
    }
    sums = reduce(DataFrame.unionByName, [
        rows.agg(F.sum("c").alias("c")).withColumn("name", F.lit(name))
        for name, rows in parts.items()])
    return sums.agg(*[
        cents_to_money(F.coalesce(F.sum(F.when(F.col("name") == name, F.col("c"))), F.lit(0)))
        .alias(name) for name in parts])


# --- reference SQL (DuckDB dialect) --------------------------------------------------

_CENTS = "CAST(round(total_price * 100) AS BIGINT)"

REVENUE_BY_MONTH_SQL = with_models(f"""
, m AS (SELECT date_trunc('month', order_date) AS month, count(*) AS total_orders,
               count(DISTINCT customer_id) AS unique_customers, sum({_CENTS}) AS c,
               sum(quantity) AS units_sold
        FROM qualifying WHERE order_date IS NOT NULL GROUP BY 1)
SELECT CAST(month AS DATE) AS month, total_orders, unique_customers,
       {MONEY_SQL.format(c='c')} AS gross_revenue, CAST(units_sold AS BIGINT) AS units_sold,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='c', n='total_orders'))} AS avg_order_value
FROM m
""")

REVENUE_BY_CATEGORY_MONTH_SQL = with_models(f"""
, m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, d.category,
               count(*) AS total_orders, sum({_CENTS}) AS c, sum(quantity) AS units_sold
        FROM qualifying q JOIN dim_products d USING (product_id)
        WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, category, total_orders, {MONEY_SQL.format(c='c')} AS gross_revenue,
       CAST(units_sold AS BIGINT) AS units_sold,
       CASE WHEN sum(c) OVER (PARTITION BY month) <> 0
            THEN CAST(c AS DOUBLE) / CAST(sum(c) OVER (PARTITION BY month) AS DOUBLE) END
         AS category_share
FROM m
""")

REVENUE_BY_STATE_SQL = with_models(f"""
, m AS (SELECT d.address_state, count(DISTINCT q.customer_id) AS customers,
               count(*) AS total_orders, sum({_CENTS}) AS c
        FROM qualifying q JOIN dim_customers d USING (customer_id) GROUP BY 1)
SELECT address_state, customers, total_orders, {MONEY_SQL.format(c='c')} AS gross_revenue,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='c', n='customers'))} AS revenue_per_customer
FROM m
""")

REVENUE_BY_SUPPLIER_SQL = with_models(f"""
, m AS (SELECT d.supplier, count(DISTINCT q.product_id) AS products_sold,
               count(*) AS total_orders, sum(quantity) AS units_sold, sum({_CENTS}) AS c
        FROM qualifying q JOIN dim_products d USING (product_id) GROUP BY 1)
SELECT supplier, products_sold, total_orders, CAST(units_sold AS BIGINT) AS units_sold,
       {MONEY_SQL.format(c='c')} AS gross_revenue,
       rank() OVER (ORDER BY c DESC NULLS FIRST) AS supplier_rank
FROM m
""")

STATUS_MIX_DAILY_SQL = with_models(f"""
, m AS (SELECT order_date, status, count(*) AS total_orders, sum({_CENTS}) AS c
        FROM fact_orders GROUP BY 1, 2)
SELECT order_date, status, total_orders,
       CASE WHEN c IS NOT NULL THEN {MONEY_SQL.format(c='c')} END AS stated_value,
       CAST(total_orders AS DOUBLE) / sum(total_orders) OVER (PARTITION BY order_date)
         AS share_of_day
FROM m
""")

RETURN_RATE_BY_PRODUCT_SQL = with_models("""
, m AS (SELECT product_id, count(*) FILTER (WHERE status = 'completed') AS completed_orders,
               count(*) FILTER (WHERE status = 'returned') AS returned_orders,
               count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders
        FROM fact_orders GROUP BY 1)
SELECT *, CASE WHEN completed_orders + returned_orders <> 0
               THEN returned_orders / (completed_orders + returned_orders) END AS return_rate
FROM m
""")

RETURN_RATE_BY_CATEGORY_SQL = with_models(f"""
, m AS (SELECT d.category, count(*) FILTER (WHERE status = 'completed') AS completed_orders,
               count(*) FILTER (WHERE status = 'returned') AS returned_orders,
               coalesce(sum({_CENTS}) FILTER (WHERE status = 'returned'), 0) AS rc
        FROM fact_orders f JOIN dim_products d USING (product_id) GROUP BY 1)
SELECT category, completed_orders, returned_orders,
       CASE WHEN completed_orders + returned_orders <> 0
            THEN returned_orders / (completed_orders + returned_orders) END AS return_rate,
       {MONEY_SQL.format(c='rc')} AS returned_value
FROM m
""")

TOP10_PRODUCTS_PER_CATEGORY_SQL = with_models(
    f", mart AS (WITH {TOP_PRODUCTS_BODY.strip().lstrip(',')})\n"
    "SELECT category, product_id, product_name, gross_revenue, category_rank\n"
    "FROM mart WHERE category_rank <= 10")

PRODUCT_ABC_CLASSES_SQL = with_models(
    f", mart AS (WITH {TOP_PRODUCTS_BODY.strip().lstrip(',')}),\n"
    """c AS (SELECT product_id, gross_revenue,
             sum(gross_revenue) OVER (ORDER BY gross_revenue DESC, product_id
                                      ROWS UNBOUNDED PRECEDING) AS cum,
             sum(gross_revenue) OVER () AS total
      FROM mart)
SELECT product_id, gross_revenue,
       CASE WHEN total <> 0 THEN CAST(cum AS DOUBLE) / CAST(total AS DOUBLE) END
         AS cumulative_share,
       CASE WHEN cum - gross_revenue < total * 0.80 THEN 'A'
            WHEN cum - gross_revenue < total * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c""")

PRODUCT_ROLLING_7D_UNITS_SQL = with_models("""
, d AS (SELECT product_id, order_date, sum(quantity) AS u, count(*) AS n
        FROM qualifying WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.product_id, a.order_date, CAST(a.u AS BIGINT) AS units_sold,
       CAST(sum(b.u) AS BIGINT) AS units_7d, CAST(sum(b.n) AS BIGINT) AS orders_7d
FROM d a JOIN d b ON a.product_id = b.product_id
     AND b.order_date BETWEEN a.order_date - INTERVAL 6 DAY AND a.order_date
GROUP BY a.product_id, a.order_date, a.u
""")

ORDER_VS_CATALOG_PRICE_GAP_SQL = with_models(f"""
, m AS (SELECT q.product_id, d.unit_price AS list_price, count(*) AS total_orders,
               sum(CAST(round(q.unit_price * 100) AS BIGINT)) AS pc, count(q.unit_price) AS priced,
               count(*) FILTER (WHERE q.unit_price < d.unit_price) AS orders_below_list,
               count(*) FILTER (WHERE q.unit_price > d.unit_price) AS orders_above_list
        FROM qualifying q JOIN dim_products d USING (product_id) GROUP BY 1, 2)
SELECT product_id, list_price, total_orders,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='pc', n='priced'))} AS avg_order_price,
       orders_below_list, orders_above_list
FROM m
""")

ORDER_VALUE_PERCENTILES_SQL = with_models("""
, v AS (SELECT d.category, q.total_price,
               row_number() OVER (PARTITION BY d.category ORDER BY q.total_price) AS pos,
               count(*) OVER (PARTITION BY d.category) AS n
        FROM qualifying q JOIN dim_products d USING (product_id))
SELECT category, max(n) AS total_orders,
       max(total_price) FILTER (WHERE pos = ceil(0.5 * n)) AS p50,
       max(total_price) FILTER (WHERE pos = ceil(0.9 * n)) AS p90,
       max(total_price) FILTER (WHERE pos = ceil(0.99 * n)) AS p99
FROM v GROUP BY category
""")

_CALENDAR_SQL = f"""
, d AS (SELECT order_date, count(*) AS n, sum({_CENTS}) AS c
        FROM qualifying WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))
                    AS DATE) AS order_date FROM d),
f AS (SELECT cal.order_date, coalesce(n, 0) AS n, coalesce(c, 0) AS c
      FROM cal LEFT JOIN d USING (order_date))
"""

DAILY_REVENUE_CALENDAR_SQL = with_models(_CALENDAR_SQL + f"""
SELECT order_date, CAST(n AS BIGINT) AS total_orders, {MONEY_SQL.format(c='c')} AS gross_revenue,
       {MONEY_SQL.format(c='sum(c) OVER (ORDER BY order_date ROWS 6 PRECEDING)')}
         AS revenue_7d_calendar
FROM f
""")

REVENUE_ANOMALY_DAYS_SQL = with_models(_CALENDAR_SQL + f"""
, s AS (SELECT order_date, {MONEY_SQL.format(c='c')} AS gross_revenue,
               CAST(c AS DOUBLE) / 100 AS g,
               count(*) OVER w AS k, avg(CAST(c AS DOUBLE) / 100) OVER w AS trailing_mean,
               stddev_pop(CAST(c AS DOUBLE) / 100) OVER w AS trailing_sd
        FROM f WINDOW w AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
z AS (SELECT order_date, gross_revenue, trailing_mean, trailing_sd,
             CASE WHEN trailing_sd <> 0 THEN (g - trailing_mean) / trailing_sd END AS z_score
      FROM s WHERE k = 28)
SELECT * FROM z WHERE abs(z_score) > 3
""")

MART_REVENUE_RECONCILIATION_SQL = with_models(f"""
, q AS (SELECT *, {_CENTS} AS c FROM qualifying)
SELECT {MONEY_SQL.format(c='coalesce(sum(c), 0)')} AS qualifying_revenue,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE order_date IS NOT NULL), 0)')}
         AS daily_total,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE product_id IN (SELECT product_id FROM dim_products)), 0)')}
         AS product_total,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE customer_id IN (SELECT customer_id FROM dim_customers)), 0)')}
         AS customer_total,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE order_date IS NULL), 0)')}
         AS null_date_revenue,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE product_id NOT IN (SELECT product_id FROM dim_products)), 0)')}
         AS product_orphan_revenue,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM dim_customers)), 0)')}
         AS customer_orphan_revenue
FROM q
""")
