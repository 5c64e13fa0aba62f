"""Revenue and buyers for the sales dashboard, with subtotals for every mix of attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money
from starmart.plans.marts import CUSTOMER_LTV_BODY, MONEY_SQL, qualifying_orders, with_models

ATTRIBUTES = ("month", "category", "address_state", "customer_segment")


def _with_totals(rows: DataFrame, attribute: str) -> DataFrame:
    """Each row twice: with its ``attribute`` and, to be summed over all its values, without.

    ``by_`` and the attribute's name says which, as null is a value too.
    """
    rows = rows.withColumn(f"by_{attribute}", F.explode(F.array(F.lit(True), F.lit(False))))
    return rows.withColumn(attribute, F.when(F.col(f"by_{attribute}"), F.col(attribute)))


def _first_row(*within: str) -> Column:
    """Whether a row is its buyer's first, or their first of each value of ``within``."""
    others = [name for name in ("month", "category") if name not in within]
    return F.row_number().over(Window.partitionBy("customer_id", *within).orderBy(*others)) == 1


def sales_cube(fact: DataFrame, dim_products: DataFrame, customer_ltv: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue for each of the 16 subsets of ``ATTRIBUTES``.

    ``grouped_by`` names a row's subset; attributes outside it are null. Within it null
    is a value too: an order without a date, product row or customer row stays in.
    ``customer_ltv`` is the lifetime value mart of the same orders, which has the state and
    segment of every buyer with a customer row.

    A buyer is counted where their first row counts, so no task has to hold the buyers of
    a group. A buyer has one state and one segment, so over these the counts are added up.
    """
    sums = [F.sum(name).alias(name) for name in ("n", "units", "c")]
    orders = qualifying_orders(fact).select(
        "customer_id", "product_id", F.trunc("order_date", "month").alias("month"), F.lit(1).alias("n"),
        F.col("quantity").alias("units"), cents("total_price").alias("c"))
    per_category = (orders.join(dim_products.select("product_id", "category"), "product_id", "left")
                    .groupBy("customer_id", "month", "category").agg(*sums))
    rows = per_category.join(customer_ltv.select("customer_id", "address_state", "customer_segment"), "customer_id", "left")
    rows = rows.select("*", _first_row().alias("first"), _first_row("month").alias("first_in_month"),
                       _first_row("category").alias("first_in_category"))
    for attribute in ("month", "category"):
        rows = _with_totals(rows, attribute)
    # With both attributes each row of a buyer is a group of its own.
    counts = (F.when(F.col("by_month") & F.col("by_category"), True).when(F.col("by_month"), F.col("first_in_month"))
              .when(F.col("by_category"), F.col("first_in_category")).otherwise(F.col("first")))
    rows = (rows.groupBy(*ATTRIBUTES, "by_month", "by_category")
            .agg(*sums, F.count_if(F.col("customer_id").isNotNull() & counts).alias("buyers")))
    for attribute in ("address_state", "customer_segment"):
        rows = _with_totals(rows, attribute)
    names = F.array_compact(F.array(*[F.when(F.col(f"by_{a}"), F.lit(a)) for a in ATTRIBUTES]))
    return (rows.groupBy(F.array_join(names, ",").alias("grouped_by"), *ATTRIBUTES)
            .agg(F.sum("n").alias("total_orders"), F.sum("buyers").alias("unique_customers"),
                 F.sum("units").alias("units_sold"), cents_to_money(F.sum("c")).alias("gross_revenue")))


# --- reference SQL (DuckDB dialect) --------------------------------------------------

SALES_CUBE_SQL = with_models(f"""
, ltv AS ({with_models(CUSTOMER_LTV_BODY)}),
o AS (SELECT CAST(date_trunc('month', q.order_date) AS DATE) AS month, p.category, c.address_state,
             l.customer_segment, q.customer_id, q.quantity, CAST(round(q.total_price * 100) AS BIGINT) AS c
      FROM qualifying q LEFT JOIN dim_products p USING (product_id) LEFT JOIN dim_customers c USING (customer_id)
      LEFT JOIN ltv l USING (customer_id))
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({a}) = 0 THEN '{a}' END" for a in ATTRIBUTES)}) AS grouped_by,
       {", ".join(ATTRIBUTES)}, count(*) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS units_sold, {MONEY_SQL.format(c="sum(c)")} AS gross_revenue
FROM o GROUP BY CUBE ({", ".join(ATTRIBUTES)}) HAVING count(*) > 0
""")
