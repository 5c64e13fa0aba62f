"""Catalogue reports: EU/US list prices, stock cover and stock value by supplier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money
from starmart.operators.dedup import latest_per_key
from starmart.plans.marts import MONEY_SQL, qualifying_orders, with_models

# Days of sales that set the stock cover rate.
COVER_WINDOW_DAYS = 28


def eu_us_price_gap(catalog_sheets: DataFrame) -> DataFrame:
    """Per product on both sheets: the latest US and EU list prices and their ratio."""
    latest = latest_per_key(catalog_sheets, ["product_id", "region"])
    both = (latest.groupBy("product_id")
            .agg(F.max(F.col("region") == "US").alias("on_us"),
                 F.max(F.col("region") == "EU").alias("on_eu"),
                 F.max(F.when(F.col("region") == "US", F.col("unit_price"))).alias("us_price"),
                 F.max(F.when(F.col("region") == "EU", F.col("unit_price"))).alias("eu_price"))
            .where(F.col("on_us") & F.col("on_eu")))
    ratio = F.when(F.col("us_price") != 0, F.col("eu_price") / F.col("us_price"))
    return both.select("product_id", "us_price", "eu_price", ratio.alias("eu_to_us_ratio"))


def stock_cover_days(fact: DataFrame, dim_products: DataFrame,
                     window_days: int = COVER_WINDOW_DAYS) -> DataFrame:
    """Per US product: stock on hand, units sold in the last ``window_days`` days
    up to the latest qualifying order date, and the days that stock would last."""
    dated = qualifying_orders(fact).where(F.col("order_date").isNotNull())
    latest = dated.agg(F.max("order_date").alias("d")).first()["d"]
    units = F.lit(0).cast("long")
    if latest is not None:
        recent = (dated.where(F.col("order_date") >= F.date_sub(F.lit(latest), window_days - 1))
                  .groupBy("product_id").agg(F.sum("quantity").alias("u")))
        joined = dim_products.select("product_id", "stock_quantity").join(
            recent, "product_id", "left")
        units = F.coalesce(F.col("u"), F.lit(0)).cast("long")
    else:
        joined = dim_products.select("product_id", "stock_quantity")
    cover = F.when(units != 0, F.col("stock_quantity") / (units / F.lit(window_days)))
    return joined.select("product_id", "stock_quantity", units.alias("units_28d"),
                         cover.cast("double").alias("cover_days"))


def inventory_value_by_supplier(dim_products: DataFrame) -> DataFrame:
    """Per supplier: products, units on hand and stock value at list price (exact cents)."""
    value = cents("unit_price") * F.col("stock_quantity")
    agg = dim_products.groupBy("supplier").agg(
        F.count(F.lit(1)).alias("products"),
        F.coalesce(F.sum("stock_quantity"), F.lit(0)).alias("units_on_hand"),
        F.coalesce(F.sum(value), F.lit(0)).alias("v"))
    return agg.select("supplier", "products", F.col("units_on_hand").cast("long"),
                      cents_to_money("v").alias("stock_value"))


# --- reference SQL (DuckDB dialect) --------------------------------------------------

EU_US_PRICE_GAP_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY product_id, region
             ORDER BY ingested_at DESC NULLS FIRST, name ASC NULLS LAST, category ASC NULLS LAST,
                      unit_price ASC NULLS LAST, stock_quantity ASC NULLS LAST,
                      supplier ASC NULLS LAST) AS rn FROM catalog_sheets) WHERE rn = 1)
SELECT u.product_id, u.unit_price AS us_price, e.unit_price AS eu_price,
       CASE WHEN u.unit_price <> 0 THEN e.unit_price / u.unit_price END AS eu_to_us_ratio
FROM l u JOIN l e ON u.product_id = e.product_id AND u.region = 'US' AND e.region = 'EU'
"""

STOCK_COVER_DAYS_SQL = with_models("""
, d AS (SELECT max(order_date) AS d FROM qualifying WHERE order_date IS NOT NULL),
u AS (SELECT product_id, sum(quantity) AS u FROM qualifying, d
      WHERE order_date BETWEEN d.d - INTERVAL 27 DAY AND d.d GROUP BY 1)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(u.u, 0) AS BIGINT) AS units_28d,
       CASE WHEN coalesce(u.u, 0) <> 0 THEN p.stock_quantity / (u.u / 28.0) END AS cover_days
FROM dim_products p LEFT JOIN u USING (product_id)
""")

INVENTORY_VALUE_BY_SUPPLIER_SQL = with_models(f"""
SELECT supplier, count(*) AS products, CAST(coalesce(sum(stock_quantity), 0) AS BIGINT)
         AS units_on_hand,
       {MONEY_SQL.format(c='coalesce(sum(CAST(round(unit_price * 100) AS BIGINT) * stock_quantity), 0)')}
         AS stock_value
FROM dim_products GROUP BY supplier
""")
