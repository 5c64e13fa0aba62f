"""History kept in the staged loads: as-of rebuilds, status changes, versions.

Staging keeps every load, so the state of any key at any load can be
recovered. Versioned histories take one row per key and load (the tie rule
of the dimension picks it), compare it with the key's previous load, and
number the versions with a running count of changes; all windows are
partitioned by the key, so each key's loads stay in one task and keys
spread over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import utc_date
from starmart.operators.dedup import latest_per_key
from starmart.plans.models import DIMENSION_REGION, FACT_ORDERS_SQL, build_fact_orders, clean_customer_rows

CUSTOMER_TRACKED = ["full_name", "email", "phone", "address_street", "address_city",
                    "address_state", "address_zip", "address_country", "customer_since"]


def fact_orders_as_of(order_feed: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """The order fact as it stood at ``instant``: only loads ingested by then count."""
    ts = F.lit(instant).cast("timestamp")
    return build_fact_orders(order_feed.where(F.col("ingested_at") <= ts))


def versions(rows: DataFrame, keys: list[str], tracked: list[str],
             time_col: str = "ingested_at") -> DataFrame:
    """Collapse per-load rows into versions of the tracked attributes.

    ``rows`` has one row per key and load. A load opens a new version when a
    tracked value differs from the previous load's (nulls equal). Returns
    one row per version with ``version``, the tracked values, ``valid_from``,
    ``valid_to`` and ``is_current``.
    """
    w = Window.partitionBy(*keys).orderBy(time_col)
    state = F.struct(*[F.col(c) for c in tracked])
    previous = F.lag(state).over(w)
    changed = previous.isNull() | ~state.eqNullSafe(previous)
    marked = rows.withColumn("_new", changed.cast("int"))
    numbered = marked.withColumn("version", F.sum("_new").over(
        w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    starts = numbered.where(F.col("_new") == 1)
    wv = Window.partitionBy(*keys).orderBy("version")
    valid_to = F.lead(time_col).over(wv)
    return starts.select(*keys, "version", *tracked, F.col(time_col).alias("valid_from"),
                         valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def customer_scd2_history(customer_feed: DataFrame) -> DataFrame:
    """Versioned customer history: one row per attribute version, with its validity."""
    per_load = clean_customer_rows(latest_per_key(customer_feed, ["customer_id", "ingested_at"]))
    return versions(per_load, ["customer_id"], CUSTOMER_TRACKED)


def product_price_history(catalog_sheets: DataFrame) -> DataFrame:
    """Versioned list price per product and sheet: one row per price version."""
    per_load = latest_per_key(catalog_sheets, ["product_id", "region", "ingested_at"])
    return versions(per_load, ["product_id", "region"], ["unit_price"])


def order_status_transitions(order_feed: DataFrame) -> DataFrame:
    """Counts of status changes between an order's successive loads."""
    per_load = latest_per_key(order_feed, ["order_id", "ingested_at"])
    w = Window.partitionBy("order_id").orderBy("ingested_at")
    prev: Column = F.lag(F.struct("status")).over(w)
    pairs = (per_load.select("order_id", prev["status"].alias("from_status"),
                             F.col("status").alias("to_status"), prev.isNotNull().alias("_has"))
             .where(F.col("_has") & ~F.col("from_status").eqNullSafe(F.col("to_status"))))
    return (pairs.groupBy("from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("order_id").alias("orders")))


def _in_force(history: DataFrame, key: str, *values: Column) -> DataFrame:
    """Versions with the dates they hold for; one that is replaced on its first date never holds."""
    first, until = utc_date("valid_from"), utc_date("valid_to")
    return (history.select(key, *values, first.alias("first"), until.alias("until"))
            .where("until is null or first < until"))


def fact_orders_with_versions(fact: DataFrame, customer_history: DataFrame, price_history: DataFrame) -> DataFrame:
    """Per order: the customer version and list-price version in force on its date, with state and price.

    Both are null for an order without a date, or dated before the first version. Versions of one
    key never overlap, so no order is doubled.
    """
    customers = _in_force(customer_history, "customer_id", F.col("version").alias("customer_version"), F.col("address_state"))
    prices = _in_force(price_history.where(F.col("region") == DIMENSION_REGION), "product_id",
                       F.col("version").alias("price_version"), F.col("unit_price").alias("list_price"))
    rows = fact.select("order_id", "customer_id", "product_id", "order_date")
    for key, held in (("customer_id", customers), ("product_id", prices)):
        day = F.col("order_date")
        match = (rows[key] == held[key]) & (day >= held["first"]) & (held["until"].isNull() | (day < held["until"]))
        rows = rows.join(held, match, "left").drop(held[key], held["first"], held["until"])
    return rows


# --- reference SQL (DuckDB dialect) --------------------------------------------------

FACT_ORDERS_AS_OF_INSTANT = "2024-01-01 00:00:00"


def _fact_as_of_sql(instant: str) -> str:
    from starmart.plans.models import FACT_ORDERS_SQL
    return (f"WITH order_feed AS (SELECT * FROM order_feed "
            f"WHERE ingested_at <= TIMESTAMPTZ '{instant}+00')\n{FACT_ORDERS_SQL}")


FACT_ORDERS_AS_OF_SQL = _fact_as_of_sql(FACT_ORDERS_AS_OF_INSTANT)

ORDER_STATUS_TRANSITIONS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY order_id, ingested_at
             ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                      quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                      total_price ASC NULLS LAST, order_date ASC NULLS LAST,
                      status ASC NULLS LAST) AS rn FROM order_feed) WHERE rn = 1),
p AS (SELECT order_id, lag(status) OVER w AS from_status, status AS to_status,
             row_number() OVER w AS k
      FROM l WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM p WHERE k > 1 AND from_status IS DISTINCT FROM to_status
GROUP BY 1, 2
"""

PRODUCT_PRICE_HISTORY_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY product_id, region, ingested_at
             ORDER BY name ASC NULLS LAST, category ASC NULLS LAST, unit_price ASC NULLS LAST,
                      stock_quantity ASC NULLS LAST, supplier ASC NULLS LAST) AS rn
           FROM catalog_sheets) WHERE rn = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1
                       OR unit_price IS DISTINCT FROM lag(unit_price) OVER w THEN 1 ELSE 0 END
                  AS new
      FROM l WINDOW w AS (PARTITION BY product_id, region ORDER BY ingested_at)),
v AS (SELECT *, sum(new) OVER (PARTITION BY product_id, region ORDER BY ingested_at
                                ROWS UNBOUNDED PRECEDING) AS version FROM c)
SELECT product_id, region, CAST(version AS INTEGER) AS version, unit_price,
       ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY product_id, region ORDER BY version) AS valid_to,
       lead(ingested_at) OVER (PARTITION BY product_id, region ORDER BY version) IS NULL
         AS is_current
FROM v WHERE new = 1
"""

CUSTOMER_SCD2_HISTORY_SQL = """
WITH l AS (SELECT customer_id, name AS full_name, lower(trim(email, ' ')) AS email, phone,
                  address.street AS address_street, address.city AS address_city,
                  address.state AS address_state, address.zip AS address_zip,
                  address.country AS address_country,
                  CAST(created_at AS TIMESTAMP) AS customer_since, ingested_at
           FROM (SELECT *, row_number() OVER (
                   PARTITION BY customer_id, ingested_at
                   ORDER BY name ASC NULLS LAST, email ASC NULLS LAST, phone ASC NULLS LAST,
                            address.street ASC NULLS LAST, address.city ASC NULLS LAST,
                            address.state ASC NULLS LAST, address.zip ASC NULLS LAST,
                            address.country ASC NULLS LAST, created_at ASC NULLS LAST) AS rn
                 FROM customer_feed) WHERE rn = 1),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1
                  OR (full_name, email, phone, address_street, address_city, address_state,
                      address_zip, address_country, customer_since)
                     IS DISTINCT FROM
                     (lag(full_name) OVER w, lag(email) OVER w, lag(phone) OVER w,
                      lag(address_street) OVER w, lag(address_city) OVER w,
                      lag(address_state) OVER w, lag(address_zip) OVER w,
                      lag(address_country) OVER w, lag(customer_since) OVER w)
                  THEN 1 ELSE 0 END AS new
      FROM l WINDOW w AS (PARTITION BY customer_id ORDER BY ingested_at)),
v AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY ingested_at
                                ROWS UNBOUNDED PRECEDING) AS version FROM c)
SELECT customer_id, CAST(version AS INTEGER) AS version, full_name, email, phone,
       address_street, address_city, address_state, address_zip, address_country,
       customer_since, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY version) IS NULL AS is_current
FROM v WHERE new = 1
"""

FACT_ORDERS_WITH_VERSIONS_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL}), c AS ({CUSTOMER_SCD2_HISTORY_SQL}), p AS ({PRODUCT_PRICE_HISTORY_SQL})
SELECT f.order_id, f.customer_id, f.product_id, f.order_date, c.version AS customer_version, c.address_state,
       p.version AS price_version, p.unit_price AS list_price
FROM f
LEFT JOIN c ON c.customer_id = f.customer_id AND f.order_date >= CAST(c.valid_from AS DATE)
           AND (c.valid_to IS NULL OR f.order_date < CAST(c.valid_to AS DATE))
LEFT JOIN p ON p.product_id = f.product_id AND p.region = 'US' AND f.order_date >= CAST(p.valid_from AS DATE)
           AND (p.valid_to IS NULL OR f.order_date < CAST(p.valid_to AS DATE))
"""
