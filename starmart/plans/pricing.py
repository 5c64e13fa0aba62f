"""Sales under each list price a product has had."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money, utc_date
from starmart.operators.ranking import materialize
from starmart.plans.history import PRODUCT_PRICE_HISTORY_SQL, product_price_history
from starmart.plans.marts import MONEY_SQL, qualifying_orders, with_models
from starmart.plans.models import DIMENSION_REGION


def sales_by_price_version(fact: DataFrame, catalog_sheets: DataFrame,
                           region: str = DIMENSION_REGION) -> DataFrame:
    """Per list price version of a product: days in force, orders, units and revenue.

    A version is in force from the date it was loaded to the day before the next
    version's; the last one runs on. One replaced on its first date is never in
    force. Orders from before a product's first version count nowhere.
    """
    sheet = catalog_sheets.where(F.col("region") == F.lit(region))
    prices = product_price_history(sheet).select(
        "product_id", "version", F.col("unit_price").alias("list_price"), "valid_from",
        utc_date("valid_from").alias("first_day"), utc_date("valid_to").alias("end_day"))
    # One row per product and day, however many orders a product has.
    daily = materialize(
        qualifying_orders(fact).where(F.col("order_date").isNotNull())
        .groupBy("product_id", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").alias("units"),
             F.sum(cents("total_price")).alias("c"))).withColumnRenamed("product_id", "sold")
    last_day = F.lit(daily.agg(F.max("order_date")).first()[0]).cast("date")
    in_force = ((F.col("sold") == F.col("product_id")) & (F.col("order_date") >= F.col("first_day"))
                & (F.col("end_day").isNull() | (F.col("order_date") < F.col("end_day"))))
    until = F.least(F.coalesce("end_day", F.date_add(last_day, 1)), F.date_add(last_day, 1))
    days = F.when(last_day.isNull(), 0).otherwise(
        F.greatest(F.datediff(until, "first_day"), F.lit(0)))

    def total(col: str) -> F.Column:
        return F.coalesce(F.sum(col), F.lit(0)).cast("long")

    return (prices.join(daily, in_force, "left")
            .groupBy("product_id", "version", "list_price", "valid_from",
                     days.cast("int").alias("days_in_force"))
            .agg(total("orders").alias("total_orders"), total("units").alias("units_sold"),
                 cents_to_money(total("c")).alias("gross_revenue"))
            .withColumn("units_per_day", F.when(F.col("days_in_force") > 0,
                                                F.col("units_sold") / F.col("days_in_force"))))


# Reference SQL (DuckDB dialect).
SALES_BY_PRICE_VERSION_SQL = with_models(f"""
, prices AS (SELECT *, CAST(valid_from AS DATE) AS first_day, CAST(valid_to AS DATE) AS end_day
             FROM ({PRODUCT_PRICE_HISTORY_SQL}) WHERE region = 'US'),
dated AS (SELECT * FROM qualifying WHERE order_date IS NOT NULL),
sold AS (SELECT p.product_id, p.version, count(*) AS n, sum(quantity) AS units,
                sum(CAST(round(total_price * 100) AS BIGINT)) AS c
         FROM prices p JOIN dated d ON d.product_id = p.product_id AND order_date >= first_day
                                   AND (end_day IS NULL OR order_date < end_day)
         GROUP BY 1, 2),
days AS (SELECT *, greatest(0, least(coalesce(end_day, last_day + 1), last_day + 1) - first_day)
                     AS days_in_force
         FROM prices, (SELECT CAST(max(order_date) AS DATE) AS last_day FROM dated))
SELECT product_id, version, unit_price AS list_price, valid_from,
       CAST(days_in_force AS INTEGER) AS days_in_force, coalesce(n, 0) AS total_orders,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       {MONEY_SQL.format(c='coalesce(c, 0)')} AS gross_revenue,
       CASE WHEN days_in_force > 0 THEN coalesce(units, 0) / days_in_force END AS units_per_day
FROM days LEFT JOIN sold USING (product_id, version)
""")
