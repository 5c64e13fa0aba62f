"""Which categories the buyers of a product also buy from.

Listing every pair of products in a customer's purchases grows with the square
of what the customer bought. Counting a customer's products per category first
answers the same question with one row per product and category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import materialize
from starmart.plans.marts import qualifying_orders, with_models


def product_cooccurrence_lift(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per product and category: how many of its buyers bought another product there, and the lift.

    A lift above 1 means that the product's buyers buy from the category more
    often than buyers in general. Orders without a customer id or a catalogue
    product are left out; a null category is a category of its own.
    """
    bought = materialize(
        qualifying_orders(fact).where(F.col("customer_id").isNotNull())
        .select("customer_id", "product_id").distinct()
        .join(dim_products.select("product_id", "category"), "product_id"))
    per_category = bought.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("products"))
    # One short list per customer, as long as the catalogue has categories.
    interests = per_category.groupBy("customer_id").agg(
        F.collect_list(F.struct("category", "products")).alias("interests"))
    other_product = ~F.col("category").eqNullSafe(F.col("own")) | (F.col("products") > 1)
    shared = (bought.withColumnRenamed("category", "own").join(interests, "customer_id")
              .select("product_id", "own", F.inline("interests")).where(other_product)
              .groupBy("product_id", "category")
              .agg(F.count(F.lit(1)).alias("shared_customers")))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    popularity = per_category.groupBy(F.col("category").alias("popular")).agg(
        F.count(F.lit(1)).alias("category_buyers"))
    customers = bought.agg(F.count_distinct("customer_id")).first()[0]
    lift = ((F.col("shared_customers") / F.col("buyers"))
            / (F.col("category_buyers") / F.lit(customers)))
    rank = F.rank().over(Window.partitionBy("product_id")
                         .orderBy(F.col("shared_customers").desc()))
    return (shared.join(buyers, "product_id")
            .join(popularity, F.col("category").eqNullSafe(F.col("popular")))
            .select("product_id", "category", "buyers", "shared_customers", lift.alias("lift"),
                    rank.cast("long").alias("category_rank")))


# Reference SQL (DuckDB dialect), stated over all pairs of a customer's products.
PRODUCT_COOCCURRENCE_LIFT_SQL = with_models("""
, bought AS (SELECT DISTINCT customer_id, product_id, category
             FROM qualifying JOIN dim_products USING (product_id) WHERE customer_id IS NOT NULL),
shared AS (SELECT a.product_id, b.category, count(DISTINCT a.customer_id) AS shared_customers
           FROM bought a JOIN bought b
             ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
           GROUP BY 1, 2),
buyers AS (SELECT product_id, count(*) AS buyers FROM bought GROUP BY 1),
popularity AS (SELECT category, count(DISTINCT customer_id) AS category_buyers
               FROM bought GROUP BY 1)
SELECT s.product_id, s.category, buyers, shared_customers,
       (shared_customers / buyers)
         / (category_buyers / (SELECT count(DISTINCT customer_id) FROM bought)) AS lift,
       rank() OVER (PARTITION BY s.product_id ORDER BY shared_customers DESC) AS category_rank
FROM shared s JOIN buyers USING (product_id)
JOIN popularity p ON s.category IS NOT DISTINCT FROM p.category
""")
