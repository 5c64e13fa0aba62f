"""Job entry points: each reads the staged tables from a folder and runs one job.

Every function takes ``(spark, folder)``, where ``folder`` holds the staged
feeds as ``order_feed.parquet``, ``customer_feed.parquet`` and
``catalog_sheets.parquet`` (plus the raw export tables for the file loads),
and returns the job's result as a DataFrame. Jobs that store tables write
them under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.checks import DataQualityError, custom_check
from starmart.operators.ranking import materialize
from starmart.plans import (approx, audits, catalog, cross_selling, cube, customers, erasure, graphs, history,
                            incremental, learning, loads, lookup, marts, models, pricing, quality, reach, refresh,
                            restatements, sales, updates)
from starmart.sources import exports
from starmart.sources import json_lines as json_parse
from starmart.streaming import orders as stream_orders
from starmart.session import scratch_path
from starmart.sources.store import TableStore
from starmart.sources.tables import read_staging, read_table


def fact(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact built from the folder's order feed."""
    return models.build_fact_orders(read_table(spark, folder, "order_feed"))


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension built from the folder's customer feed."""
    return models.build_dim_customers(read_table(spark, folder, "customer_feed"))


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension built from the folder's catalogue sheets."""
    return models.build_dim_products(read_table(spark, folder, "catalog_sheets"))


def new_store(spark: SparkSession, name: str) -> TableStore:
    """A table store in a fresh folder under the shared checkpoint folder."""
    return TableStore(spark, scratch_path(spark, name))


# --- star schema -------------------------------------------------------------

def build_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order fact (latest staged row per order) and warn about orphan orders."""
    store = new_store(spark, "fact")
    refresh.write_model(store, "fact_orders", fact(spark, folder))
    stored = store.read("fact_orders")
    refresh.warn_orphans(stored, dim_customers(spark, folder), dim_products(spark, folder))
    return stored


def build_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer dimension: latest record per customer, cleaned."""
    store = new_store(spark, "customers")
    refresh.write_model(store, "dim_customers", dim_customers(spark, folder))
    return store.read("dim_customers")


def build_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Store the product dimension: latest US-sheet row per product, trimmed."""
    store = new_store(spark, "products")
    refresh.write_model(store, "dim_products", dim_products(spark, folder))
    return store.read("dim_products")


# --- marts -------------------------------------------------------------------

def product_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The product performance mart built from the folder's feeds."""
    return marts.build_mart_top_products(fact(spark, folder), dim_products(spark, folder))


def customer_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The customer lifetime value mart built from the folder's feeds."""
    return marts.build_mart_customer_ltv(fact(spark, folder), dim_customers(spark, folder))


def build_mart_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily revenue mart in date order."""
    store = new_store(spark, "daily-mart")
    refresh.write_mart(store, "mart_daily_revenue",
                       marts.build_mart_daily_revenue(fact(spark, folder)))
    return store.read("mart_daily_revenue")


def build_mart_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Store the product performance mart in order of revenue rank."""
    store = new_store(spark, "product-mart")
    refresh.write_mart(store, "mart_top_products", product_mart(spark, folder))
    return store.read("mart_top_products")


def build_mart_customer_ltv(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer lifetime value mart, highest value first."""
    store = new_store(spark, "customer-mart")
    refresh.write_mart(store, "mart_customer_ltv", customer_mart(spark, folder))
    return store.read("mart_customer_ltv")


def store_marts_for_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the customer and product marts for lookups; returns what each lookup finds."""
    store = new_store(spark, "lookup")
    f = materialize(fact(spark, folder))
    lookup.store_for_lookup(store, "mart_customer_ltv",
                            marts.build_mart_customer_ltv(f, dim_customers(spark, folder)))
    lookup.store_for_lookup(store, "mart_top_products",
                            marts.build_mart_top_products(f, dim_products(spark, folder)))
    return lookup.lookup_totals(store)


def store_fact_for_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order fact for lookups by customer, product or date; returns it read back in full."""
    store = new_store(spark, "fact-lookup")
    lookup.store_fact_for_lookup(store, fact(spark, folder))
    return lookup.whole_fact(store.read("fact_orders"))


# --- checks and refresh ------------------------------------------------------

def staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The five staging checks over the staged feeds."""
    st = read_staging(spark, folder)
    return quality.staging_checks(spark, st["order_feed"], st["customer_feed"],
                                  st["catalog_sheets"])


def model_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The six model checks over freshly built models.

    Several checks read the fact, so it is built once and checkpointed.
    """
    return quality.model_checks(spark, dim_customers(spark, folder),
                                dim_products(spark, folder), materialize(fact(spark, folder)))


def mart_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The five mart checks over freshly built marts.

    The fact feeds all three marts, so it is built once and checkpointed.
    """
    f = materialize(fact(spark, folder))
    return quality.mart_checks(
        spark, marts.build_mart_daily_revenue(f),
        marts.build_mart_top_products(f, dim_products(spark, folder)),
        marts.build_mart_customer_ltv(f, dim_customers(spark, folder)))


def gated_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The gated daily refresh; returns the check report of every layer that ran.

    A failed gate ends the refresh; here the report is returned instead of
    raising, so the caller sees which check stopped it.
    """
    store = new_store(spark, "refresh")
    try:
        return refresh.gated_refresh_from_folder(spark, folder, store)
    except DataQualityError:
        return store.read("check_report").orderBy(
            F.expr("case layer when 'staging' then 1 when 'models' then 2 else 3 end"),
            "position")


def build_models(spark: SparkSession, folder: str) -> DataFrame:
    """Register the staged feeds, then rebuild and store the three models."""
    store = new_store(spark, "models")
    refresh.register_staging(store, folder)
    return refresh.build_models(spark, store)


def build_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the models, then rebuild the marts from the stored models."""
    store = new_store(spark, "marts")
    refresh.register_staging(store, folder)
    refresh.build_models(spark, store)
    return refresh.build_marts(spark, store)


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """An ungated refresh stopped inside a write and restarted with the same run id.

    The first attempt stores staging and models, then stops while writing
    the daily mart: its files are written but never committed. The restart
    skips the tables that run already committed, ignores the stray files and
    finishes the rest.
    """
    store = new_store(spark, "restart")
    staging = read_staging(spark, folder)
    run_id = uuid.uuid4().hex
    refresh.stage_tables(store, staging, run_id)
    refresh.build_models(spark, store, run_id)
    store.prepare(marts.build_mart_daily_revenue(store.read("fact_orders")),
                  "mart_daily_revenue", key="order_date")
    return refresh.full_refresh(spark, staging, store, run_id)


def custom_quality_check(spark: SparkSession, folder: str) -> DataFrame:
    """Example user check: fact orders with more than 8 units must exist."""
    large = fact(spark, folder).agg(F.count_if(F.col("quantity") > 8).alias("n"))
    return custom_check(spark, "fact_large_quantity", large, expect_zero=False)



# --- sales reports -----------------------------------------------------------

def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of qualifying orders."""
    return sales.revenue_by_month(fact(spark, folder))


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per category and month."""
    return sales.revenue_by_category_month(fact(spark, folder), dim_products(spark, folder))


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and revenue per customer state."""
    return sales.revenue_by_state(fact(spark, folder), dim_customers(spark, folder))


def revenue_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, units and products sold per supplier."""
    return sales.revenue_by_supplier(fact(spark, folder), dim_products(spark, folder))


def status_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and stated value per day and raw status."""
    return sales.status_mix_daily(fact(spark, folder))


def return_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by final status and return rate per product."""
    return sales.return_rate_by_product(fact(spark, folder))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return rate and returned value per category."""
    return sales.return_rate_by_category(fact(spark, folder), dim_products(spark, folder))


def top10_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling products of each category, ties at the cut kept."""
    return sales.top_products_per_category(product_mart(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """ABC classes of sold products by cumulative revenue share."""
    return sales.product_abc_classes(product_mart(spark, folder))


def product_rolling_7d_units(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and selling day: units that day and over seven calendar days."""
    return sales.product_rolling_7d_units(fact(spark, folder))


def order_vs_catalog_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Charged prices against the current US list price per product."""
    return sales.order_vs_catalog_price_gap(fact(spark, folder), dim_products(spark, folder))


def order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact order value percentiles per category."""
    return sales.order_value_percentiles(fact(spark, folder), dim_products(spark, folder))


def daily_revenue_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled daily revenue with a seven-calendar-day rolling sum."""
    return sales.daily_revenue_calendar(fact(spark, folder))


def revenue_anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days more than three standard deviations from the trailing 28-day mean."""
    return sales.revenue_anomaly_days(fact(spark, folder))


def mart_revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Store models and marts, then reconcile qualifying revenue with the stored marts' totals."""
    store = new_store(spark, "reconciliation")
    refresh.register_staging(store, folder)
    refresh.build_models(spark, store)
    refresh.build_marts(spark, store)
    return sales.mart_revenue_reconciliation(
        *[store.read(name) for name in ("fact_orders", "dim_products", "dim_customers",
                                        "mart_daily_revenue", "mart_top_products",
                                        "mart_customer_ltv")])


def product_cooccurrence_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, the categories its buyers also buy from, with lift."""
    return cross_selling.product_cooccurrence_lift(fact(spark, folder),
                                                   dim_products(spark, folder))


def sales_by_price_version(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, units and revenue under each list price of a product."""
    return pricing.sales_by_price_version(fact(spark, folder),
                                          read_table(spark, folder, "catalog_sheets"))


# --- customer analytics --------------------------------------------------------

def new_vs_returning_daily(spark: SparkSession, folder: str) -> DataFrame:
    """New and returning buying customers per day."""
    return customers.new_vs_returning_daily(fact(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cohort retention."""
    return customers.customer_cohort_retention(fact(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat-purchase rhythm per customer."""
    return customers.customer_order_gaps(fact(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary scores per buying customer."""
    return customers.customer_rfm_scores(customer_mart(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and revenue per state and lifetime-value segment."""
    return customers.segment_summary(customer_mart(spark, folder))


def customer_days_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """Days from sign-up to first qualifying order per buying customer."""
    return customers.customer_days_to_first_order(customer_mart(spark, folder))


def email_domain_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers and lifetime revenue per email domain."""
    return customers.email_domain_revenue(customer_mart(spark, folder))


def customer_email_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised emails shared by several customers."""
    return customers.customer_email_duplicates(dim_customers(spark, folder))


# --- catalogue ---------------------------------------------------------------------

def customers_by_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store the purchase day summary, then count the customers of every range of whole months from it."""
    store = new_store(spark, "reach")
    store.write(reach.purchase_day_pairs(fact(spark, folder)), "purchase_day_pairs")
    summary = store.read("purchase_day_pairs")
    return reach.customers_in_ranges(summary, reach.month_ranges(summary))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Store the dashboard's table of sales with all subtotals; returns it."""
    f, customers_now = materialize(fact(spark, folder)), dim_customers(spark, folder)
    store = new_store(spark, "sales-cube")
    store.write(cube.sales_cube(f, dim_products(spark, folder), marts.build_mart_customer_ltv(f, customers_now)), "sales_cube")
    return store.read("sales_cube")


def fact_orders_with_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Store each order with the customer and price versions in force on its date; returns the table."""
    store = new_store(spark, "fact-versions")
    store.write(history.fact_orders_with_versions(
        fact(spark, folder), history.customer_scd2_history(read_table(spark, folder, "customer_feed")),
        history.product_price_history(read_table(spark, folder, "catalog_sheets"))),
        "fact_orders_with_versions", key="order_id")
    return store.read("fact_orders_with_versions")


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as reported at the end of every later month of loads."""
    return restatements.revenue_restatements(read_table(spark, folder, "order_feed"))


def eu_us_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Current EU and US list prices per product on both sheets."""
    return catalog.eu_us_price_gap(read_table(spark, folder, "catalog_sheets"))


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of stock cover per US product."""
    return catalog.stock_cover_days(fact(spark, folder), dim_products(spark, folder))


def inventory_value_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Products, units on hand and stock value per supplier."""
    return catalog.inventory_value_by_supplier(dim_products(spark, folder))


# --- audits --------------------------------------------------------------------------

def orphan_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders whose customer or product has no dimension row."""
    return audits.orphan_rows_report(fact(spark, folder), dim_customers(spark, folder),
                                     dim_products(spark, folder))


def duplicate_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids repeated in the order and customer staging tables."""
    st = read_staging(spark, folder)
    return audits.duplicate_keys_report(st["order_feed"], st["customer_feed"])


def invalid_price_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders whose total does not match quantity times price."""
    return audits.invalid_price_orders(fact(spark, folder))


def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls per column of the three staging tables."""
    return audits.column_null_profile(read_staging(spark, folder))


def status_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw status spelling in the order feed."""
    return audits.status_value_audit(read_table(spark, folder, "order_feed"))


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Days between order date and first arrival in staging."""
    return audits.late_arrival_report(read_table(spark, folder, "order_feed"), fact(spark, folder))


def table_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Latest load, loads and rows of the latest load per staging table."""
    return audits.table_freshness(read_staging(spark, folder))


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each order export file's header differs from the expected columns."""
    return audits.csv_header_drift(read_table(spark, folder, "order_export_lines"))


def order_load_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per order load: rows, new, changed and repeated orders."""
    return audits.order_load_changes(read_table(spark, folder, "order_feed"))


def invalid_price_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per order date: orders failing or escaping the price check."""
    return audits.invalid_price_rate_daily(fact(spark, folder))


def ltv_by_signup_month(spark: SparkSession, folder: str) -> DataFrame:
    """Buying customers and lifetime value per sign-up month."""
    return customers.ltv_by_signup_month(customer_mart(spark, folder))


# --- history -------------------------------------------------------------------------

def fact_orders_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact as it stood at 2024-01-01 00:00 UTC."""
    return history.fact_orders_as_of(read_table(spark, folder, "order_feed"),
                                     history.FACT_ORDERS_AS_OF_INSTANT.replace(" ", "T") + "Z")


def order_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes between successive loads of an order."""
    return history.order_status_transitions(read_table(spark, folder, "order_feed"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned list prices per product and sheet."""
    return history.product_price_history(read_table(spark, folder, "catalog_sheets"))


def customer_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned customer attributes, merged load by load into a stored history."""
    store = new_store(spark, "customer-history")
    return incremental.merge_customer_history(
        spark, store, read_table(spark, folder, "customer_feed"))


# --- loads from raw files ------------------------------------------------------------

# Load instant stamped on rows staged from the raw export tables.
LOAD_INSTANT = "2025-01-01T06:00:00Z"


def stage_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the order CSV export lines, rejected ones apart; returns the stored staging table."""
    staged, rejected = loads.stage_orders_csv(read_table(spark, folder, "order_export_lines"),
                                              LOAD_INSTANT)
    store = new_store(spark, "csv-load")
    loads.load_to_staging(store, staged, "stg_orders", rejected)
    return store.read("stg_orders")


def order_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines rejected by the CSV order load, with the reason."""
    _, rejected = loads.stage_orders_csv(read_table(spark, folder, "order_export_lines"),
                                         LOAD_INSTANT)
    return rejected


def stage_customers_json(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the customer JSON lines, rejected ones apart; returns the stored table."""
    staged, rejected = loads.stage_customers_json(
        read_table(spark, folder, "customer_json_lines"), LOAD_INSTANT)
    store = new_store(spark, "json-load")
    loads.load_to_staging(store, staged, "stg_customers", rejected)
    return store.read("stg_customers")


def customer_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """JSON lines rejected by the customer load, with the reason."""
    _, rejected = loads.stage_customers_json(read_table(spark, folder, "customer_json_lines"),
                                             LOAD_INSTANT)
    return rejected


def reload_staging_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load order_feed into stg_orders twice; the second load replaces the first."""
    store = new_store(spark, "reload")
    rows = read_table(spark, folder, "order_feed")
    loads.load_to_staging(store, rows, "stg_orders")
    loads.load_to_staging(store, rows, "stg_orders")
    return store.read("stg_orders")


# --- exports ---------------------------------------------------------------------------

def export_marts_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Build the marts and write the stored ones as CSV folders; returns the daily mart read back."""
    store, out = new_store(spark, "export"), scratch_path(spark, "csv-export")
    refresh.register_staging(store, folder)
    refresh.build_models(spark, store)
    refresh.build_marts(spark, store)
    refresh.export_marts(store, out)
    return exports.read_csv_as(spark, f"{out}/mart_daily_revenue",
                               store.read("mart_daily_revenue").schema)


def export_customers_nested_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension as nested JSON Lines; returns the files read back."""
    out = scratch_path(spark, "json-export")
    exports.write_json_lines(exports.nest_customers(dim_customers(spark, folder)), out)
    return exports.read_json_lines_as(spark, out, exports.NESTED_CUSTOMER)


# In-process embedded database used as the JDBC target of the round trip.
JDBC_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def orders_jdbc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order fact to a database table twice (replacing rows) and read it back.

    Uses an in-memory embedded database, which lives inside the Spark
    driver's JVM; on a cluster, point the URL at a shared database.
    """
    url = f"jdbc:derby:memory:starmart_{uuid.uuid4().hex[:8]};create=true"
    # Only text of a stated length can be compared in this database.
    props = {"driver": JDBC_DRIVER, "createTableColumnTypes": "order_id VARCHAR(32672)"}
    f = fact(spark, folder)
    exports.jdbc_replace(f, url, "FACT_ORDERS", props)
    exports.jdbc_replace(f, url, "FACT_ORDERS", props)
    return exports.jdbc_read(spark, url, "FACT_ORDERS", f.schema, props, key="order_id")


def write_fact_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Store the order fact partitioned by order date; returns it read back in full."""
    out = scratch_path(spark, "fact-by-date")
    f = fact(spark, folder)
    exports.write_by_date(f, out)
    return exports.read_by_date(spark, out, f.schema)


# --- incremental maintenance -------------------------------------------------------------

def merge_order_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the order feed's loads, oldest first, into an initially empty stored fact."""
    store = new_store(spark, "merge-orders")
    return incremental.merge_order_loads(spark, store, read_table(spark, folder, "order_feed"))


def merge_customer_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the customer feed's loads into an initially empty stored dimension."""
    store = new_store(spark, "merge-customers")
    return incremental.merge_customer_loads(
        spark, store, read_table(spark, folder, "customer_feed"))


# Rows loaded before this instant are in the tables that the incremental refresh starts from.
UPDATE_FROM = "2024-06-01T00:00:00Z"


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build the models and marts as of an instant, then take in all later loads; returns what changed."""
    store, feeds = new_store(spark, "incremental-refresh"), read_staging(spark, folder)
    earlier = F.col("ingested_at") < F.lit(UPDATE_FROM).cast("timestamp")
    updates.build_tables(spark, store, {name: feed.where(earlier) for name, feed in feeds.items()})
    return updates.update_tables(spark, store, feeds)


# Customers without an order from this date on are erased by the erasure job.
INACTIVE_SINCE = "2024-01-01"


def erase_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tables with customer data, then erase the customers who stopped ordering."""
    store, feeds = new_store(spark, "erasure"), read_staging(spark, folder)
    store.write(feeds["customer_feed"], "stg_customers")
    incremental.merge_customer_loads(spark, store, feeds["customer_feed"])
    incremental.merge_customer_history(spark, store, feeds["customer_feed"])
    refresh.write_mart(store, "mart_customer_ltv", customer_mart(spark, folder))
    active = feeds["order_feed"].where(F.col("order_date") >= INACTIVE_SINCE).select("customer_id")
    return erasure.erase_customers(store, feeds["customer_feed"].join(active, "customer_id", "left_anti"))


# Date range recomputed by the range refresh job.
REFRESH_RANGE = ("2024-06-01", "2024-06-30")


def refresh_daily_mart_range(spark: SparkSession, folder: str) -> DataFrame:
    """Store the daily mart, then recompute June 2024 only; returns that range's rows."""
    store = new_store(spark, "range-refresh")
    refresh.write_model(store, "fact_orders", fact(spark, folder))
    f = store.read("fact_orders")
    refresh.write_mart(store, "mart_daily_revenue", marts.build_mart_daily_revenue(f))
    return incremental.refresh_daily_range(store, f, *REFRESH_RANGE)


# --- streaming -----------------------------------------------------------------------------


def _stream_parts(spark: SparkSession, name: str):
    return new_store(spark, name), scratch_path(spark, f"{name}-checkpoint")


def stream_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact kept current from the order feed read as a stream."""
    store, checkpoint = _stream_parts(spark, "stream-fact")
    return stream_orders.stream_fact_orders(stream_orders.feed_stream(spark, folder),
                                            store, checkpoint)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Daily revenue kept current from the order stream."""
    store, checkpoint = _stream_parts(spark, "stream-daily")
    return stream_orders.stream_daily_revenue(stream_orders.feed_stream(spark, folder),
                                              store, checkpoint)


def stream_drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The order stream with exact repeated rows removed, appended to a table."""
    store, checkpoint = _stream_parts(spark, "stream-distinct")
    return stream_orders.stream_drop_exact_duplicates(
        stream_orders.feed_stream(spark, folder), store, checkpoint)


def stream_load_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Per-load data-quality counters from the order stream."""
    store, checkpoint = _stream_parts(spark, "stream-monitor")
    return stream_orders.stream_load_monitor(stream_orders.feed_stream(spark, folder),
                                             store, checkpoint)


def stream_on_time_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-day on-time and late order counts from the order stream."""
    store, checkpoint = _stream_parts(spark, "stream-on-time")
    return stream_orders.stream_on_time_order_counts(stream_orders.feed_stream(spark, folder),
                                                     store, checkpoint)


# --- approximate aggregates and sampling -----------------------------------------------------

def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per day."""
    return approx.approx_distinct_customers_daily(fact(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate order value quantiles per category and month."""
    return approx.approx_order_value_quantiles(fact(spark, folder), dim_products(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with more than one percent of a month's qualifying orders."""
    return approx.approx_heavy_hitter_products(fact(spark, folder))


def sample_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded one-percent sample of fact orders from every status."""
    return approx.sample_orders_by_status(materialize(fact(spark, folder)))


# --- linking records and models ----------------------------------------------------------

def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customers linked transitively through a shared email or phone number."""
    return graphs.identity_clusters(dim_customers(spark, folder))


def merge_duplicate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store one record per person and which record each customer id belongs to."""
    store = new_store(spark, "persons")
    customers_now = materialize(dim_customers(spark, folder))
    store.write(graphs.identity_clusters(customers_now), "customer_clusters", key="customer_id")
    store.write(graphs.merge_accounts(customers_now, store.read("customer_clusters"),
                                      fact(spark, folder)), "merged_customers", key="cluster_id")
    return store.read("merged_customers")


def fuzzy_customer_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Customer records from the feed and the sign-up files that likely describe one person.

    Records are the latest feed record per customer and every accepted
    sign-up line; each gets the id of its match group.
    """
    feed = dim_customers(spark, folder).select(
        F.concat(F.lit("feed:"), F.col("customer_id")).alias("record_id"),
        F.lit("customer_feed").alias("source"), "customer_id",
        F.col("full_name").alias("name"), "email", "address_street", "address_zip")
    lines = read_table(spark, folder, "customer_json_lines")
    signups = (json_parse.parse_customer_lines(lines).where(F.col("reason").isNull())
               .select(F.concat(F.lit("signup:"), F.col("file_name"), F.lit(":"),
                                F.col("line_no").cast("string")).alias("record_id"),
                       F.lit("customer_json_lines").alias("source"), "customer_id", "name",
                       "email", "address_street", "address_zip"))
    records = feed.unionByName(signups)
    matches = graphs.fuzzy_customer_matches(records)
    return records.join(matches, "record_id").select(
        "record_id", "source", "customer_id", "name", "match_id", "match_size")


def customer_kmeans_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Four behavioural segments by k-means on spend, frequency and recency."""
    return learning.kmeans_segments(customer_rfm_scores(spark, folder))


def predict_order_return(spark: SparkSession, folder: str) -> DataFrame:
    """Return probability of each delivered order from 2024-07-01 on."""
    return learning.order_return_risk(fact(spark, folder), dim_products(spark, folder))


def predict_customer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability of each customer who bought before 2024-07-01."""
    return learning.churn_risk(fact(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily units per product for the four weeks after the last order date."""
    return learning.demand_forecast(fact(spark, folder))
