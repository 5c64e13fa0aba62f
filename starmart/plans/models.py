"""Star schema: the order fact and the customer and product dimensions.

Each builder keeps the latest staged row per key (``latest_per_key``) and
types and cleans it. Nothing is dropped for being dirty: invalid prices,
orphan ids and every status spelling stay in the fact, flagged, so that
each mart decides what counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (normalize_email, parse_date, parse_timestamp_ntz,
                                price_is_valid, trim_spaces)
from starmart.operators.dedup import latest_per_key

# Catalogue sheet that defines the product dimension.
DIMENSION_REGION = "US"

FACT_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                "total_price", "order_date", "status", "price_is_valid", "ingested_at"]


def type_order_rows(rows: DataFrame) -> DataFrame:
    """Staged order rows in the fact's shape: typed date and the price flag."""
    return rows.select(
        "order_id", "customer_id", "product_id", "quantity", "unit_price", "total_price",
        parse_date("order_date").alias("order_date"), "status",
        price_is_valid().alias("price_is_valid"), "ingested_at")


def build_fact_orders(order_feed: DataFrame) -> DataFrame:
    """One row per order_id: its latest staged row, typed and flagged."""
    return type_order_rows(latest_per_key(order_feed, "order_id"))


def clean_customer_rows(rows: DataFrame) -> DataFrame:
    """Staged customer records in the dimension's shape (address flattened)."""
    addr = F.col("address")
    return rows.select(
        "customer_id", F.col("name").alias("full_name"),
        normalize_email("email").alias("email"), "phone",
        addr["street"].alias("address_street"), addr["city"].alias("address_city"),
        addr["state"].alias("address_state"), addr["zip"].alias("address_zip"),
        addr["country"].alias("address_country"),
        parse_timestamp_ntz("created_at").alias("customer_since"), "ingested_at")


def build_dim_customers(customer_feed: DataFrame) -> DataFrame:
    """One row per customer_id: the latest record, email normalised, sign-up typed."""
    return clean_customer_rows(latest_per_key(customer_feed, "customer_id"))


def clean_product_rows(rows: DataFrame) -> DataFrame:
    """Catalogue rows in the dimension's shape (text trimmed of outer spaces)."""
    return rows.select(
        "product_id", trim_spaces("name").alias("product_name"),
        trim_spaces("category").alias("category"), "unit_price", "stock_quantity",
        trim_spaces("supplier").alias("supplier"), "region", "ingested_at")


def build_dim_products(catalog_sheets: DataFrame, region: str = DIMENSION_REGION) -> DataFrame:
    """One row per product of one sheet: its latest row there, text trimmed.

    The region filter comes first, so a newer row on another sheet never
    replaces this sheet's row; Catalyst pushes it into the scan.
    """
    sheet = catalog_sheets.where(F.col("region") == F.lit(region))
    return clean_product_rows(latest_per_key(sheet, "product_id"))


# Reference SQL for the three models over the staged tables (DuckDB dialect);
# tests compare the DataFrame builders with it.
FACT_ORDERS_SQL = """
SELECT order_id, customer_id, product_id, quantity, unit_price, total_price,
       CAST(order_date AS DATE) AS order_date, status,
       abs(total_price - quantity * unit_price) < 0.01 AS price_is_valid, ingested_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingested_at DESC NULLS FIRST, customer_id ASC NULLS LAST,
                 product_id ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                 total_price ASC NULLS LAST, order_date ASC NULLS LAST, status ASC NULLS LAST
      ) AS rn FROM order_feed)
WHERE rn = 1
"""

DIM_CUSTOMERS_SQL = """
SELECT customer_id, name AS full_name, lower(trim(email, ' ')) AS email, phone,
       address.street AS address_street, address.city AS address_city,
       address.state AS address_state, address.zip AS address_zip,
       address.country AS address_country, CAST(created_at AS TIMESTAMP) AS customer_since,
       ingested_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY ingested_at DESC NULLS FIRST, name ASC NULLS LAST, email ASC NULLS LAST,
                 phone ASC NULLS LAST, address.street ASC NULLS LAST,
                 address.city ASC NULLS LAST, address.state ASC NULLS LAST,
                 address.zip ASC NULLS LAST, address.country ASC NULLS LAST,
                 created_at ASC NULLS LAST
      ) AS rn FROM customer_feed)
WHERE rn = 1
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, trim(name, ' ') AS product_name, trim(category, ' ') AS category,
       unit_price, stock_quantity, trim(supplier, ' ') AS supplier, region, ingested_at
FROM (SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY ingested_at DESC NULLS FIRST, name ASC NULLS LAST, category ASC NULLS LAST,
                 unit_price ASC NULLS LAST, stock_quantity ASC NULLS LAST,
                 supplier ASC NULLS LAST
      ) AS rn FROM catalog_sheets WHERE region = 'US')
WHERE rn = 1
"""
