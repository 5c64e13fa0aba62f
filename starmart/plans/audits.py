"""Data-quality reports that list or profile problem rows.

They complement the pass/fail checks: each check count can be traced to
the rows behind it here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import utc_date
from starmart.functions.cleaning import CANONICAL_STATUSES, COMPLETED
from starmart.plans.marts import with_models


def orphan_rows_report(fact: DataFrame, dim_customers: DataFrame,
                       dim_products: DataFrame) -> DataFrame:
    """One row per fact order and missing reference ('customer' or 'product')."""
    cols = ["order_id", "customer_id", "product_id", "status", "order_date"]
    no_customer = (fact.select(*cols).join(dim_customers.select("customer_id"), "customer_id",
                                           "left_anti")
                   .withColumn("missing", F.lit("customer")))
    no_product = (fact.select(*cols).join(dim_products.select("product_id"), "product_id",
                                          "left_anti")
                  .withColumn("missing", F.lit("product")))
    out = ["order_id", "missing", "customer_id", "product_id", "status", "order_date"]
    return no_customer.select(*out).unionByName(no_product.select(*out))


def _duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("_distinct"),
        F.count_distinct("ingested_at").alias("load_count"))
    return (per_key.where(F.col("row_count") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    F.col("row_count").cast("long"), F.col("load_count").cast("long"),
                    (F.col("row_count") - F.col("_distinct")).cast("long").alias("copy_rows")))


def duplicate_keys_report(order_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Ids on more than one staged row, with their rows, loads and exact copies."""
    return (_duplicate_keys(order_feed, "order_feed", "order_id")
            .unionByName(_duplicate_keys(customer_feed, "customer_feed", "customer_id")))


def invalid_price_orders(fact: DataFrame) -> DataFrame:
    """Fact orders whose total is off quantity x price, or cannot be checked."""
    expected = F.col("quantity").cast("double") * F.col("unit_price")
    return (fact.where(~F.coalesce(F.col("price_is_valid"), F.lit(False)))
            .select("order_id", "quantity", "unit_price", "total_price",
                    expected.alias("expected_total"),
                    (F.col("total_price") - expected).alias("difference"),
                    "price_is_valid", "status"))


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column (struct fields as ``parent.field``): rows, nulls, null share.

    Each table is scanned once; the per-column counts are unpivoted after
    the aggregation.
    """
    frames = []
    for name, df in tables.items():
        columns: list[tuple[str, F.Column]] = []
        for field in df.schema.fields:
            columns.append((field.name, F.col(field.name)))
            if isinstance(field.dataType, T.StructType):
                columns += [(f"{field.name}.{sub.name}", F.col(field.name)[sub.name])
                            for sub in field.dataType.fields]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(c.isNull()).alias(f"_n{i}") for i, (_, c) in enumerate(columns)])
        pairs = F.array(*[F.struct(F.lit(col_name).alias("column_name"),
                                   F.col(f"_n{i}").alias("null_count"))
                          for i, (col_name, _) in enumerate(columns)])
        frames.append(agg.select(F.lit(name).alias("table_name"), F.col("_rows"),
                                 F.inline(pairs)))
    out = reduce(DataFrame.unionByName, frames)
    return out.select("table_name", "column_name", F.col("_rows").alias("row_count"),
                      F.col("null_count").cast("long"),
                      F.when(F.col("_rows") != 0, F.col("null_count") / F.col("_rows"))
                      .cast("double").alias("null_share"))


def status_value_audit(order_feed: DataFrame) -> DataFrame:
    """Every raw status spelling: rows, orders, whether canonical, whether it counts as revenue."""
    return (order_feed.groupBy("status")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("order_id").alias("order_count"))
            .select("status", "row_count", "order_count",
                    F.col("status").isin(*CANONICAL_STATUSES).alias("canonical"),
                    F.coalesce(F.col("status") == COMPLETED, F.lit(False))
                    .alias("counts_as_revenue")))


def late_arrival_report(order_feed: DataFrame, fact: DataFrame) -> DataFrame:
    """How many days after its order date each order first reached staging."""
    first_seen = order_feed.groupBy("order_id").agg(F.min("ingested_at").alias("first_seen"))
    lags = (first_seen.join(fact.select("order_id", "order_date"), "order_id")
            .where(F.col("order_date").isNotNull())
            .select(F.datediff(utc_date("first_seen"), F.col("order_date")).alias("lag_days")))
    per_lag = lags.groupBy("lag_days").agg(F.count(F.lit(1)).alias("orders"))
    # One row per distinct lag, so the share's window over all rows is small.
    total = F.sum("orders").over(Window.partitionBy())
    return per_lag.select(F.col("lag_days").cast("int"), "orders",
                          (F.col("orders") / total).cast("double").alias("share"))


def table_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Per staged table: first and last load instant, number of loads, rows of the last load."""
    frames = []
    for name, df in tables.items():
        loads = df.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("n"))
        frames.append(loads.agg(
            F.lit(name).alias("table_name"), F.min("ingested_at").alias("first_load"),
            F.max("ingested_at").alias("last_load"), F.count(F.lit(1)).alias("loads"),
            F.max_by("n", "ingested_at").alias("last_load_rows")))
    return reduce(DataFrame.unionByName, frames).select(
        "table_name", "first_load", "last_load", F.col("loads").cast("long"),
        F.col("last_load_rows").cast("long"))


# Order export columns in their expected order.
EXPECTED_ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                          "total_price", "order_date", "status"]


def csv_header_drift(lines: DataFrame,
                     expected: list[str] = EXPECTED_ORDER_COLUMNS) -> DataFrame:
    """Per export file: its header names, expected names it lacks, names it adds,
    whether the expected names it has are out of order, and its data lines.

    The header is line 0 split on commas, names kept exactly.
    """
    want = F.array(*[F.lit(c) for c in expected])
    files = lines.groupBy("file_name").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("line"))).alias("_header_line"),
        F.count_if(F.col("line_no") > 0).alias("data_lines"))
    header = F.split(F.col("_header_line"), ",", -1)
    with_header = files.withColumn("header", header)
    h = F.col("header")
    present_in_header = F.filter(h, lambda x: F.array_contains(want, x))
    present_in_expected = F.filter(want, lambda x: F.array_contains(h, x))
    return with_header.select(
        "file_name", "header",
        F.filter(want, lambda x: ~F.array_contains(h, x)).alias("missing_columns"),
        F.filter(h, lambda x: ~F.array_contains(want, x)).alias("extra_columns"),
        (present_in_header != present_in_expected).alias("reordered"),
        F.col("data_lines").cast("long").alias("data_lines"))


def order_load_changes(order_feed: DataFrame) -> DataFrame:
    """What each order load brought: new orders, changed orders and plain repeats.

    Per order and load the tie rule picks one row; it is compared with the
    same order's row in its previous load. ``changed_orders`` differ in any
    column, ``status_changes`` in status, ``repeated_orders`` in nothing.
    """
    from starmart.operators.dedup import latest_per_key
    per_load = latest_per_key(order_feed, ["order_id", "ingested_at"])
    cols = [c for c in order_feed.columns if c not in ("order_id", "ingested_at")]
    w = Window.partitionBy("order_id").orderBy("ingested_at")
    state = F.struct(*cols)
    prev = F.lag(state).over(w)
    marked = per_load.select(
        "ingested_at", prev.isNull().alias("_new"),
        (prev.isNotNull() & ~state.eqNullSafe(prev)).alias("_changed"),
        (prev.isNotNull() & ~F.col("status").eqNullSafe(prev["status"])).alias("_status"))
    rows = order_feed.groupBy("ingested_at").agg(F.count(F.lit(1)).alias("row_count"))
    orders = marked.groupBy("ingested_at").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("_new").alias("new_orders"),
        F.count_if("_changed").alias("changed_orders"),
        F.count_if("_status").alias("status_changes"),
        F.count_if(~F.col("_new") & ~F.col("_changed")).alias("repeated_orders"))
    return rows.join(orders, "ingested_at").select(
        "ingested_at", "row_count", "orders", "new_orders", "changed_orders", "status_changes",
        "repeated_orders")


def invalid_price_rate_daily(fact: DataFrame) -> DataFrame:
    """Per order date: fact orders, orders failing the price check, unknown, and the share."""
    agg = fact.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~F.col("price_is_valid")).alias("invalid_orders"),
        F.count_if(F.col("price_is_valid").isNull()).alias("unchecked_orders"))
    return agg.withColumn("invalid_share",
                          (F.col("invalid_orders") / F.col("orders")).cast("double"))


# --- reference SQL (DuckDB dialect) --------------------------------------------------

ORPHAN_ROWS_REPORT_SQL = with_models("""
SELECT order_id, 'customer' AS missing, customer_id, product_id, status, order_date
FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_customers d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT order_id, 'product', customer_id, product_id, status, order_date
FROM fact_orders f WHERE NOT EXISTS (SELECT 1 FROM dim_products d WHERE d.product_id = f.product_id)
""")

DUPLICATE_KEYS_REPORT_SQL = """
SELECT 'order_feed' AS table_name, order_id AS key_value, count(*) AS row_count,
       count(DISTINCT ingested_at) AS load_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_feed o2
                                          WHERE o2.order_id = o.order_id)) AS copy_rows
FROM order_feed o GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_feed', customer_id, count(*), count(DISTINCT ingested_at),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_feed c2
                                          WHERE c2.customer_id = c.customer_id))
FROM customer_feed c GROUP BY customer_id HAVING count(*) > 1
"""

INVALID_PRICE_ORDERS_SQL = with_models("""
SELECT order_id, quantity, unit_price, total_price, quantity * unit_price AS expected_total,
       total_price - quantity * unit_price AS difference, price_is_valid, status
FROM fact_orders WHERE price_is_valid IS NOT TRUE
""")

STATUS_VALUE_AUDIT_SQL = """
SELECT status, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       status IN ('completed', 'returned', 'cancelled') AS canonical,
       coalesce(status = 'completed', false) AS counts_as_revenue
FROM order_feed GROUP BY status
"""

LATE_ARRIVAL_REPORT_SQL = with_models("""
, l AS (SELECT CAST(CAST(min(o.ingested_at) AT TIME ZONE 'UTC' AS DATE) - f.order_date AS INTEGER)
               AS lag_days
        FROM order_feed o JOIN fact_orders f USING (order_id)
        WHERE f.order_date IS NOT NULL GROUP BY o.order_id, f.order_date)
SELECT lag_days, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share
FROM l GROUP BY lag_days
""")

TABLE_FRESHNESS_SQL = """
SELECT 'order_feed' AS table_name, min(ingested_at) AS first_load, max(ingested_at) AS last_load,
       count(DISTINCT ingested_at) AS loads,
       count(*) FILTER (WHERE ingested_at = (SELECT max(ingested_at) FROM order_feed))
         AS last_load_rows
FROM order_feed
UNION ALL
SELECT 'customer_feed', min(ingested_at), max(ingested_at), count(DISTINCT ingested_at),
       count(*) FILTER (WHERE ingested_at = (SELECT max(ingested_at) FROM customer_feed))
FROM customer_feed
UNION ALL
SELECT 'catalog_sheets', min(ingested_at), max(ingested_at), count(DISTINCT ingested_at),
       count(*) FILTER (WHERE ingested_at = (SELECT max(ingested_at) FROM catalog_sheets))
FROM catalog_sheets
"""

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {e} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {e} IS NULL) / count(*) AS null_share FROM {t}"
    for t, cols in [
        ("order_feed", ["order_id", "customer_id", "product_id", "quantity", "unit_price",
                        "total_price", "order_date", "status", "ingested_at"]),
        ("customer_feed", ["customer_id", "name", "email", "phone", "address",
                           "address.street", "address.city", "address.state", "address.zip",
                           "address.country", "created_at", "ingested_at"]),
        ("catalog_sheets", ["product_id", "name", "category", "unit_price", "stock_quantity",
                            "supplier", "region", "ingested_at"])]
    for c, e in [(c, c) for c in cols])

ORDER_LOAD_CHANGES_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (
             PARTITION BY order_id, ingested_at
             ORDER BY customer_id ASC NULLS LAST, product_id ASC NULLS LAST,
                      quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
                      total_price ASC NULLS LAST, order_date ASC NULLS LAST,
                      status ASC NULLS LAST) AS rn FROM order_feed) WHERE rn = 1),
p AS (SELECT ingested_at, row_number() OVER w = 1 AS is_new,
             row_number() OVER w > 1 AND (customer_id, product_id, quantity, unit_price,
                                          total_price, order_date, status)
               IS DISTINCT FROM (lag(customer_id) OVER w, lag(product_id) OVER w,
                                 lag(quantity) OVER w, lag(unit_price) OVER w,
                                 lag(total_price) OVER w, lag(order_date) OVER w,
                                 lag(status) OVER w) AS is_changed,
             row_number() OVER w > 1 AND status IS DISTINCT FROM lag(status) OVER w
               AS is_status
      FROM l WINDOW w AS (PARTITION BY order_id ORDER BY ingested_at)),
r AS (SELECT ingested_at, count(*) AS row_count FROM order_feed GROUP BY 1)
SELECT r.ingested_at, r.row_count, count(*) AS orders,
       count(*) FILTER (WHERE is_new) AS new_orders,
       count(*) FILTER (WHERE is_changed) AS changed_orders,
       count(*) FILTER (WHERE is_status) AS status_changes,
       count(*) FILTER (WHERE NOT is_new AND NOT is_changed) AS repeated_orders
FROM p JOIN r USING (ingested_at) GROUP BY r.ingested_at, r.row_count
"""

INVALID_PRICE_RATE_DAILY_SQL = with_models("""
SELECT order_date, count(*) AS orders,
       count(*) FILTER (WHERE NOT price_is_valid) AS invalid_orders,
       count(*) FILTER (WHERE price_is_valid IS NULL) AS unchecked_orders,
       CAST(count(*) FILTER (WHERE NOT price_is_valid) AS DOUBLE) / count(*) AS invalid_share
FROM fact_orders GROUP BY order_date
""")

CSV_HEADER_DRIFT_SQL = """
WITH f AS (SELECT file_name, max(line) FILTER (WHERE line_no = 0) AS header_line,
                  count(*) FILTER (WHERE line_no > 0) AS data_lines
           FROM order_export_lines GROUP BY file_name),
h AS (SELECT file_name, string_split(header_line, ',') AS header, data_lines,
             ['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price',
              'total_price', 'order_date', 'status'] AS want
      FROM f)
SELECT file_name, header,
       list_filter(want, lambda x: NOT list_contains(header, x)) AS missing_columns,
       list_filter(header, lambda x: NOT list_contains(want, x)) AS extra_columns,
       list_filter(header, lambda x: list_contains(want, x))
         <> list_filter(want, lambda x: list_contains(header, x)) AS reordered,
       data_lines
FROM h
"""
