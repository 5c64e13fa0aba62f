"""Reading the staged feed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Staged feeds and the warehouse table each stands for.
STAGING_TABLES = {
    "order_feed": "stg_orders",
    "customer_feed": "stg_customers",
    "catalog_sheets": "stg_products",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three staged feeds: order_feed, customer_feed and catalog_sheets."""
    return {name: read_table(spark, folder, name) for name in STAGING_TABLES}
