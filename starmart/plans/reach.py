"""Distinct buying customers of any date range, from a small stored summary.

Distinct counts of single days don't add up, as customers come back. But a customer
who buys in a range has exactly one first purchase day in it: a day whose previous
purchase day lies before the range. So the summary counts, for each pair of a purchase
day and the customer's previous one, how many customers have it. It grows with pairs
of days, not with customers or orders, and answers every range exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.marts import qualifying_orders, with_models


def purchase_day_pairs(fact: DataFrame) -> DataFrame:
    """The summary: per ``order_date`` and ``previous_date``, its ``customers`` and their ``total_orders``.

    ``previous_date`` is null on a customer's first day. Orders without a date or customer don't count.
    """
    days = (qualifying_orders(fact).where("order_date is not null and customer_id is not null")
            .groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n")))
    previous = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    return (days.withColumn("previous_date", previous).groupBy("order_date", "previous_date")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("total_orders")))


def month_ranges(summary: DataFrame) -> DataFrame:
    """Every range from a month's first day to the last day of the same or a later month."""
    ends = summary.agg(F.trunc(F.min("order_date"), "month").alias("first"),
                       F.trunc(F.max("order_date"), "month").alias("last"))
    month = F.expr("interval 1 month")
    return (ends.select("last", F.explode(F.sequence("first", "last", month)).alias("start_date"))
            .select("start_date", F.explode(F.sequence("start_date", "last", month)).alias("end"))
            .select("start_date", F.last_day("end").alias("end_date")))


def customers_in_ranges(summary: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per distinct range of ``ranges`` (``start_date`` to ``end_date``, both included): customers and orders.

    A range without orders, or one that ends before it starts, has 0 of both.
    """
    ranges = ranges.select("start_date", "end_date").distinct()
    starts = ranges.select(F.collect_set("start_date").alias("starts")).scalar()
    summary = summary.withColumn("starts", starts)
    day, previous = F.col("order_date"), F.col("previous_date")
    # A day pair is new to the ranges that start after its previous day; its orders count in all.
    new = summary.select("order_date", "customers", F.lit(0).cast("long").alias("total_orders"), F.explode(
        F.filter("starts", lambda start: (start <= day) & (previous.isNull() | (start > previous)))).alias("start_date"))
    orders = summary.groupBy("order_date", "starts").agg(F.sum("total_orders").alias("total_orders")).select(
        "order_date", F.lit(0).cast("long").alias("customers"), "total_orders",
        F.explode(F.filter("starts", lambda start: start <= day)).alias("start_date"))
    by_day = (new.unionByName(orders).groupBy("start_date", "order_date")
              .agg(F.sum("customers").alias("customers"), F.sum("total_orders").alias("total_orders")))
    inside = ranges.start_date.eqNullSafe(by_day.start_date) & (by_day.order_date <= ranges.end_date)
    return (ranges.join(by_day, inside, "left").groupBy(ranges.start_date, ranges.end_date)
            .agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
                 F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders")))


# --- reference SQL (DuckDB dialect) --------------------------------------------------

CUSTOMERS_BY_DATE_RANGE_SQL = with_models("""
, q AS (SELECT order_date, customer_id FROM qualifying WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(order_date)), date_trunc('month', max(order_date)),
                                         INTERVAL 1 MONTH)) AS DATE) AS day FROM q),
r AS (SELECT a.day AS start_date, last_day(b.day) AS end_date FROM m a JOIN m b ON a.day <= b.day)
SELECT start_date, end_date, count(DISTINCT customer_id) AS customers, count(customer_id) AS total_orders
FROM r LEFT JOIN q ON order_date BETWEEN start_date AND end_date GROUP BY 1, 2
""")
