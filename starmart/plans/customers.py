"""Customer analytics: first orders, cohorts, purchase rhythm, RFM scores, segments.

Orders are first reduced to one row per customer and day; a customer who
places a large share of all orders then weighs at most one row per day in
the windows and joins that follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money, mean_cents
from starmart.operators.ranking import materialize, ntile
from starmart.plans.marts import CUSTOMER_LTV_BODY, MEAN_SQL, MONEY_SQL, qualifying_orders, with_models

# Buckets of each RFM score (5 is best).
RFM_BUCKETS = 5


def _customer_days(fact: DataFrame) -> DataFrame:
    """Qualifying orders with a date and a customer, per customer and day."""
    return (qualifying_orders(fact)
            .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum(cents("total_price")).alias("c")))


def new_vs_returning_daily(fact: DataFrame) -> DataFrame:
    """Per day: customers buying for the first time, returning customers, new customers' revenue."""
    days = _customer_days(fact)
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    flagged = days.join(first, "customer_id")
    is_new = F.col("order_date") == F.col("first_date")
    agg = flagged.groupBy("order_date").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("c"))), F.lit(0)).alias("nc"))
    return agg.select("order_date", "new_customers", "returning_customers",
                      cents_to_money("nc").alias("new_revenue"))


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per first-order month cohort and month offset: active customers and retention."""
    months = (_customer_days(fact)
              .select("customer_id", F.trunc("order_date", "month").alias("month"))
              .distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    offset = F.round(F.months_between("month", "cohort_month")).cast("int")
    active = (months.join(cohorts, "customer_id")
              .groupBy("cohort_month", offset.alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))) \
            .over(Window.partitionBy("cohort_month"))
    return active.select("cohort_month", "month_offset", "active_customers",
                         size.alias("cohort_size"),
                         (F.col("active_customers") / size).cast("double").alias("retention"))


def customer_order_gaps(fact: DataFrame) -> DataFrame:
    """Per customer with orders on two or more days: orders, days, mean and longest gap."""
    days = _customer_days(fact)
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    agg = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("total_orders"), F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.max("gap").alias("max_gap_days"))
    return (agg.where(F.col("order_days") >= 2)
            .select("customer_id", F.col("total_orders").cast("long").alias("total_orders"),
                    "order_days",
                    (F.datediff("last", "first") / (F.col("order_days") - 1)).cast("double")
                    .alias("mean_gap_days"),
                    F.col("max_gap_days").cast("int").alias("max_gap_days")))


def customer_rfm_scores(mart_customer_ltv: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 (5 best) per buying customer."""
    latest = mart_customer_ltv.agg(F.max("last_order_date").alias("d")).first()["d"]
    base = mart_customer_ltv.select(
        "customer_id",
        F.datediff(F.lit(latest), F.col("last_order_date")).cast("int").alias("recency_days"),
        F.col("total_orders").alias("frequency"), F.col("lifetime_value").alias("monetary"))
    cid = F.col("customer_id").asc()
    base = materialize(base)
    scored = ntile(base, RFM_BUCKETS, [F.col("recency_days").asc_nulls_last(), cid], "rb")
    scored = ntile(scored, RFM_BUCKETS, [F.col("frequency").desc_nulls_first(), cid], "fb")
    scored = ntile(scored, RFM_BUCKETS, [F.col("monetary").desc_nulls_first(), cid], "mb")
    top = RFM_BUCKETS + 1
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary",
        (top - F.col("rb")).cast("int").alias("r_score"),
        (top - F.col("fb")).cast("int").alias("f_score"),
        (top - F.col("mb")).cast("int").alias("m_score"),
        F.concat((top - F.col("rb")).cast("string"), (top - F.col("fb")).cast("string"),
                 (top - F.col("mb")).cast("string")).alias("rfm_code"))


def segment_summary(mart_customer_ltv: DataFrame) -> DataFrame:
    """Per state and segment: customers, revenue and mean lifetime value."""
    agg = mart_customer_ltv.groupBy("address_state", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum((F.col("lifetime_value") * 100).cast("long")).alias("c"))
    return agg.select("address_state", "customer_segment", "customers",
                      cents_to_money("c").alias("revenue"),
                      cents_to_money(mean_cents(F.col("c"), F.col("customers"))).alias("avg_ltv"))


def customer_days_to_first_order(mart_customer_ltv: DataFrame) -> DataFrame:
    """Per buying customer: sign-up date, first order date and the days between."""
    signup = F.to_date("customer_since")
    return mart_customer_ltv.select(
        "customer_id", signup.alias("signup_date"), "first_order_date",
        F.datediff("first_order_date", signup).cast("int").alias("days_to_first_order"))


def email_domain_revenue(mart_customer_ltv: DataFrame) -> DataFrame:
    """Per email domain (text after the last '@'): buying customers and lifetime revenue."""
    domain = F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1))
    return (mart_customer_ltv.groupBy(domain.alias("domain"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("lifetime_value").cast("decimal(18,2)").alias("revenue")))


def customer_email_duplicates(dim_customers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more customers, with the sorted customer ids."""
    return (dim_customers.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customer_count") >= 2))


def ltv_by_signup_month(mart_customer_ltv: DataFrame) -> DataFrame:
    """Per sign-up month (null when unknown): buying customers, lifetime value and its mean."""
    agg = mart_customer_ltv.groupBy(F.trunc(F.to_date("customer_since"), "month")
                                    .alias("signup_month")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum((F.col("lifetime_value") * 100).cast("long")).alias("c"))
    return agg.select("signup_month", "customers", cents_to_money("c").alias("lifetime_value"),
                      cents_to_money(mean_cents(F.col("c"), F.col("customers")))
                      .alias("avg_lifetime_value"))


# --- reference SQL (DuckDB dialect) --------------------------------------------------

_CENTS = "CAST(round(total_price * 100) AS BIGINT)"
_DAYS = f"""
, days AS (SELECT customer_id, order_date, count(*) AS n, sum({_CENTS}) AS c
           FROM qualifying WHERE order_date IS NOT NULL AND customer_id IS NOT NULL
           GROUP BY 1, 2),
first AS (SELECT customer_id, min(order_date) AS first_date FROM days GROUP BY 1)
"""
_LTV = f", ltv AS (WITH {CUSTOMER_LTV_BODY.strip().lstrip(',')})\n"

NEW_VS_RETURNING_DAILY_SQL = with_models(_DAYS + f"""
SELECT order_date, count(*) FILTER (WHERE order_date = first_date) AS new_customers,
       count(*) FILTER (WHERE order_date > first_date) AS returning_customers,
       {MONEY_SQL.format(c='coalesce(sum(c) FILTER (WHERE order_date = first_date), 0)')}
         AS new_revenue
FROM days JOIN first USING (customer_id) GROUP BY order_date
""")

CUSTOMER_COHORT_RETENTION_SQL = with_models(_DAYS + """
, m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
        FROM days),
c AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
a AS (SELECT cohort_month,
             CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month)
                  AS INTEGER) AS month_offset,
             count(*) AS active_customers
      FROM m JOIN c USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, month_offset, active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)
""")

CUSTOMER_ORDER_GAPS_SQL = with_models(_DAYS + """
, g AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
                  AS gap FROM days)
SELECT customer_id, CAST(sum(n) AS BIGINT) AS total_orders, count(*) AS order_days,
       CAST(max(order_date) - min(order_date) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
""")

CUSTOMER_RFM_SCORES_SQL = with_models(_LTV + """
, b AS (SELECT customer_id,
               CAST((SELECT max(last_order_date) FROM ltv) - last_order_date AS INTEGER)
                 AS recency_days,
               total_orders AS frequency, lifetime_value AS monetary FROM ltv),
s AS (SELECT *,
             6 - ntile(5) OVER (ORDER BY recency_days ASC NULLS LAST, customer_id) AS r,
             6 - ntile(5) OVER (ORDER BY frequency DESC NULLS FIRST, customer_id) AS f,
             6 - ntile(5) OVER (ORDER BY monetary DESC NULLS FIRST, customer_id) AS m
      FROM b)
SELECT customer_id, recency_days, frequency, monetary, CAST(r AS INTEGER) AS r_score,
       CAST(f AS INTEGER) AS f_score, CAST(m AS INTEGER) AS m_score,
       CAST(r AS VARCHAR) || CAST(f AS VARCHAR) || CAST(m AS VARCHAR) AS rfm_code
FROM s
""")

SEGMENT_SUMMARY_SQL = with_models(_LTV + f"""
, s AS (SELECT address_state, customer_segment, count(*) AS customers,
               sum(CAST(lifetime_value * 100 AS BIGINT)) AS c FROM ltv GROUP BY 1, 2)
SELECT address_state, customer_segment, customers, {MONEY_SQL.format(c='c')} AS revenue,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='c', n='customers'))} AS avg_ltv
FROM s
""")

CUSTOMER_DAYS_TO_FIRST_ORDER_SQL = with_models(_LTV + """
SELECT customer_id, CAST(customer_since AS DATE) AS signup_date, first_order_date,
       CAST(first_order_date - CAST(customer_since AS DATE) AS INTEGER) AS days_to_first_order
FROM ltv
""")

EMAIL_DOMAIN_REVENUE_SQL = with_models(_LTV + """
SELECT CASE WHEN contains(email, '@') THEN split_part(email, '@', -1) END AS domain,
       count(*) AS customers, CAST(sum(lifetime_value) AS DECIMAL(18,2)) AS revenue
FROM ltv GROUP BY 1
""")

CUSTOMER_EMAIL_DUPLICATES_SQL = with_models("""
SELECT email, count(*) AS customer_count, list_sort(list(customer_id)) AS customer_ids
FROM dim_customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2
""")

LTV_BY_SIGNUP_MONTH_SQL = with_models(_LTV + f"""
, s AS (SELECT CAST(date_trunc('month', CAST(customer_since AS DATE)) AS DATE) AS signup_month,
               count(*) AS customers, sum(CAST(lifetime_value * 100 AS BIGINT)) AS c
        FROM ltv GROUP BY 1)
SELECT signup_month, customers, {MONEY_SQL.format(c='c')} AS lifetime_value,
       {MONEY_SQL.format(c=MEAN_SQL.format(s='c', n='customers'))} AS avg_lifetime_value
FROM s
""")
