"""How each month's revenue changed after it was first reported.

Orders arrive late, are corrected and are returned, so the fact differs at the end of
each month of loads. Instead of building it once per month, each order's state at
the end of a month of loads counts from that month on, until its next state takes it
back. These changes are summed per month of sale and month of report, and a running sum
over the few months gives every report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money, is_qualifying, utc_date
from starmart.operators.dedup import latest_per_key
from starmart.plans.marts import MONEY_SQL
from starmart.plans.models import type_order_rows


def revenue_restatements(order_feed: DataFrame) -> DataFrame:
    """Per month of sale and month of report: orders, revenue and its change since the report before.

    A report counts what was loaded before its month ended; loads without an instant count in none.
    """
    loaded = order_feed.where("ingested_at is not null").withColumn(
        "report_month", F.trunc(utc_date("ingested_at"), "month"))
    last = loaded.agg(F.max("report_month").alias("m")).scalar()
    states = latest_per_key(loaded, ["order_id", "report_month"])
    until = F.lead("report_month").over(Window.partitionBy("order_id").orderBy("report_month"))
    states = type_order_rows(states).withColumn("report_month", F.trunc(utc_date("ingested_at"), "month"))
    counted = (states.withColumn("until", until).where(is_qualifying() & F.col("order_date").isNotNull())
               .select(F.trunc("order_date", "month").alias("sales_month"), "report_month", "until",
                       cents("total_price").alias("c")))
    change = F.array(F.struct(F.col("report_month").alias("m"), F.lit(1).alias("sign")),
                     F.struct(F.col("until").alias("m"), F.lit(-1).alias("sign")))
    changes = (counted.select("sales_month", "c", F.explode(change).alias("x")).where("x.m is not null")
               .groupBy("sales_month", F.col("x.m").alias("report_month"))
               .agg(F.sum("x.sign").alias("n"), F.sum(F.col("x.sign") * F.col("c")).alias("c")))
    # From here on there is at most one row per pair of months.
    reports = changes.groupBy("sales_month").agg(F.min("report_month").alias("first")).select(
        "sales_month", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("report_month"))
    so_far = Window.partitionBy("sales_month").orderBy("report_month").rowsBetween(Window.unboundedPreceding, 0)
    totals = (reports.join(changes, ["sales_month", "report_month"], "left")
              .select("sales_month", "report_month", F.sum("n").over(so_far).alias("total_orders"),
                      F.sum("c").over(so_far).alias("c"))
              .where("total_orders > 0 and report_month >= sales_month"))
    before = Window.partitionBy("sales_month").orderBy("report_month")
    follows = F.add_months(F.lag("report_month").over(before), 1) == F.col("report_month")
    previous = F.when(follows, F.lag("c").over(before)).otherwise(0)
    return totals.select("sales_month", "report_month", "total_orders", cents_to_money("c").alias("gross_revenue"),
                         cents_to_money(F.col("c") - previous).alias("revenue_change"))


# --- reference SQL (DuckDB dialect) --------------------------------------------------

# The fact is built anew for each month of report, over the rows loaded by then.
REVENUE_RESTATEMENTS_SQL = f"""
WITH f AS (SELECT *, CAST(date_trunc('month', ingested_at) AS DATE) AS loaded FROM order_feed
           WHERE ingested_at IS NOT NULL),
r AS (SELECT CAST(unnest(generate_series(min(loaded), max(loaded), INTERVAL 1 MONTH)) AS DATE) AS report_month FROM f),
s AS (SELECT *, row_number() OVER (
        PARTITION BY report_month, order_id
        ORDER BY ingested_at DESC, customer_id ASC NULLS LAST, product_id ASC NULLS LAST, quantity ASC NULLS LAST,
                 unit_price ASC NULLS LAST, total_price ASC NULLS LAST, order_date ASC NULLS LAST,
                 status ASC NULLS LAST) AS rn
      FROM r JOIN f ON loaded <= report_month),
t AS (SELECT CAST(date_trunc('month', CAST(order_date AS DATE)) AS DATE) AS sales_month, report_month,
             count(*) AS n, sum(CAST(round(total_price * 100) AS BIGINT)) AS c
      FROM s WHERE rn = 1 AND status = 'completed' AND abs(total_price - quantity * unit_price) < 0.01
        AND order_date IS NOT NULL
      GROUP BY 1, 2)
SELECT t.sales_month, t.report_month, t.n AS total_orders, {MONEY_SQL.format(c="t.c")} AS gross_revenue,
       {MONEY_SQL.format(c="(t.c - coalesce(p.c, 0))")} AS revenue_change
FROM t LEFT JOIN t p ON p.sales_month = t.sales_month AND p.report_month = t.report_month - INTERVAL 1 MONTH
                    AND p.report_month >= p.sales_month
WHERE t.report_month >= t.sales_month
"""
