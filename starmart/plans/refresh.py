"""Whole-warehouse jobs: rebuild models, rebuild marts, and the gated refresh.

Layers are stored in a :class:`~starmart.sources.store.TableStore` and read
back by the next layer, so checks and marts reuse the stored models instead
of recomputing the dedup. A table replaces its previous version only after
it is fully written and its key is checked.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators.checks import DataQualityError, collect_report, gate, orphan_count
from starmart.plans import loads, marts, models, quality
from starmart.sources import exports
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

MODEL_TABLES = ["dim_customers", "dim_products", "fact_orders"]
MART_TABLES = ["mart_daily_revenue", "mart_top_products", "mart_customer_ltv"]
STAGING_NAMES = {"stg_orders": "order_feed", "stg_customers": "customer_feed",
                 "stg_products": "catalog_sheets"}


# Key of each stored table, and the columns its tasks sort their rows by.
MODEL_LAYOUT = {
    "dim_customers": ("customer_id", ["customer_id"]),
    "dim_products": ("product_id", ["product_id"]),
    "fact_orders": ("order_id", ["order_date", "order_id"]),
}


def write_model(store: TableStore, name: str, df: DataFrame, run_id: str | None = None) -> int:
    """Store a model as its next version; a null or repeated key rejects it."""
    key, cluster_by = MODEL_LAYOUT[name]
    return store.write(df, name, key=key, run_id=run_id, cluster_by=cluster_by)


def write_mart(store: TableStore, name: str, df: DataFrame, run_id: str | None = None) -> int:
    """Store a mart in its row order; a null or repeated key rejects it."""
    key, sort_by = {
        "mart_daily_revenue": ("order_date", marts.DAILY_ORDER),
        "mart_top_products": ("product_id", marts.TOP_PRODUCTS_ORDER),
        "mart_customer_ltv": ("customer_id", marts.customer_ltv_order()),
    }[name]
    return store.write(df, name, key=key, sort_by=sort_by, run_id=run_id)


def run_together(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run independent tasks from a thread each, so that their jobs share the executors.

    Returns each task's result. A failed task does not stop the others; the first failure
    is raised once all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
    return {name: future.result() for name, future in futures.items()}


def _counts(spark: SparkSession, pairs: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(pairs, schemas.TABLE_COUNTS)


def warn_orphans(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> dict:
    """Log a warning with the fact's orphan counts; the build carries on."""
    both = (orphan_count(fact, dim_customers, "customer_id").withColumn("kind", F.lit("customer"))
            .unionByName(orphan_count(fact, dim_products, "product_id")
                         .withColumn("kind", F.lit("product"))))
    counts = {r["kind"]: r["observed"] for r in both.collect()}
    if counts["customer"] or counts["product"]:
        log.warning("fact_orders has %d orders without a customer and %d without a product",
                    counts["customer"], counts["product"])
    return counts


def _skip(store: TableStore, name: str, run_id: str | None) -> int | None:
    """Row count of a table this run already committed, else None."""
    if run_id and store.committed_in_run(name, run_id):
        return store.current_version(name)["row_count"]
    return None


def build_models(spark: SparkSession, store: TableStore, run_id: str | None = None,
                 skip_null_ids: bool = False) -> DataFrame:
    """Rebuild dim_customers, dim_products, then fact_orders from stored staging tables.

    Returns ``(table_name, row_count)``. A failure stops later tables and
    leaves the failed table's previous version current. With ``run_id``,
    tables already committed by that run are skipped (restart). Orders without an
    id reject the fact, unless ``skip_null_ids`` leaves them out.
    """
    counts = []
    for name, build, source in [
        ("dim_customers", models.build_dim_customers, "stg_customers"),
        ("dim_products", models.build_dim_products, "stg_products"),
    ]:
        done = _skip(store, name, run_id)
        if done is None:
            done = write_model(store, name, build(store.read(source)), run_id)
        counts.append((name, done))
    done = _skip(store, "fact_orders", run_id)
    if done is None:
        orders = store.read("stg_orders")
        if skip_null_ids:
            orders = orders.where("order_id is not null")
        fact = models.build_fact_orders(orders)
        done = write_model(store, "fact_orders", fact, run_id)
        warn_orphans(store.read("fact_orders"), store.read("dim_customers"),
                     store.read("dim_products"))
    counts.append(("fact_orders", done))
    return _counts(spark, counts)


def build_marts(spark: SparkSession, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Rebuild the three marts from the stored models; returns ``(table_name, row_count)``.

    The marts are independent, so they are built together (:func:`run_together`).
    """
    fact = store.read("fact_orders")
    plans = {
        "mart_daily_revenue": lambda: marts.build_mart_daily_revenue(fact),
        "mart_top_products": lambda: marts.build_mart_top_products(
            fact, store.read("dim_products")),
        "mart_customer_ltv": lambda: marts.build_mart_customer_ltv(
            fact, store.read("dim_customers")),
    }

    def build(name: str) -> int:
        done = _skip(store, name, run_id)
        if done is None:
            done = write_mart(store, name, plans[name](), run_id)
        return done

    return _counts(spark, list(run_together({name: partial(build, name) for name in plans}).items()))


def register_staging(store: TableStore, folder: str, run_id: str | None = None
                     ) -> list[tuple[str, int]]:
    """Register the staged feeds in ``folder`` as stg_orders, stg_customers and
    stg_products without copying them; returns their row counts."""
    counts = []
    for name, source in STAGING_NAMES.items():
        done = _skip(store, name, run_id)
        if done is None:
            done = store.register_external(name, f"{folder.rstrip('/')}/{source}.parquet",
                                           run_id)
        counts.append((name, done))
    return counts


def gated_refresh_from_folder(spark: SparkSession, folder: str, store: TableStore,
                              raise_on_failure: bool = True) -> DataFrame:
    """The gated refresh over staged feeds already stored as Parquet in ``folder``."""
    run_id = uuid.uuid4().hex
    register_staging(store, folder, run_id)
    return run_gated_layers(spark, store, run_id, raise_on_failure)


def stage_tables(store: TableStore, staging: dict[str, DataFrame],
                 run_id: str | None = None) -> list[tuple[str, int]]:
    """Store the staged feeds as stg_orders, stg_customers and stg_products."""
    counts = []
    for name, source in STAGING_NAMES.items():
        done = _skip(store, name, run_id)
        if done is None:
            done = store.write(staging[source], name, run_id=run_id)
        counts.append((name, done))
    return counts


def run_gated_layers(spark: SparkSession, store: TableStore, run_id: str,
                     raise_on_failure: bool = True, lenient: bool = False) -> DataFrame:
    """Checks, models, checks, marts, checks over the staging tables already stored.

    Returns the report rows of every layer that ran (also stored as
    ``check_report``). When a check failed, nothing after its layer is built
    and :class:`DataQualityError` is raised with the report, unless
    ``raise_on_failure`` is false. A ``lenient`` run builds and checks every
    layer: failed checks are reported but stop nothing, and orders without an id
    stay out of the fact instead of rejecting it.
    """
    rows: list[dict] = []
    failure: DataQualityError | None = None

    def run_layer(report_df: DataFrame) -> bool:
        nonlocal failure
        layer_rows = collect_report(report_df)
        rows.extend(layer_rows)
        try:
            gate(layer_rows)
        except DataQualityError as err:
            if lenient:
                log.warning("%s", err)
                return True
            failure = err
            return False
        return True

    if run_layer(quality.staging_checks(spark, store.read("stg_orders"),
                                        store.read("stg_customers"),
                                        store.read("stg_products"))):
        build_models(spark, store, run_id, skip_null_ids=lenient)
        if run_layer(quality.model_checks(spark, store.read("dim_customers"),
                                          store.read("dim_products"),
                                          store.read("fact_orders"))):
            build_marts(spark, store, run_id)
            run_layer(quality.mart_checks(spark, store.read("mart_daily_revenue"),
                                          store.read("mart_top_products"),
                                          store.read("mart_customer_ltv")))
    report_df = spark.createDataFrame([tuple(r[f.name] for f in schemas.CHECK_REPORT.fields)
                                       for r in rows], schemas.CHECK_REPORT)
    store.write(report_df, "check_report", run_id=run_id)
    if failure is not None and raise_on_failure:
        raise DataQualityError(failure.check, failure.observed, rows)
    return store.read("check_report").orderBy(
        F.expr("case layer when 'staging' then 1 when 'models' then 2 else 3 end"), "position")


def gated_refresh(spark: SparkSession, staging: dict[str, DataFrame], store: TableStore,
                  raise_on_failure: bool = True) -> DataFrame:
    """Staging, checks, models, checks, marts, checks; stop at the first failed layer.

    ``staging`` holds the staged feeds (order_feed, customer_feed,
    catalog_sheets) as loaded; see :func:`run_gated_layers` for the rest.
    """
    run_id = uuid.uuid4().hex
    stage_tables(store, staging, run_id)
    return run_gated_layers(spark, store, run_id, raise_on_failure)


def refresh_from_files(spark: SparkSession, store: TableStore,
                       orders: tuple[DataFrame, DataFrame],
                       customers: tuple[DataFrame, DataFrame], products: DataFrame,
                       export_path: str | None = None, lenient: bool = False,
                       raise_on_failure: bool = True) -> DataFrame:
    """The daily refresh from raw exports: load staging, build and check every layer, export.

    ``orders`` and ``customers`` are accepted and rejected rows as
    ``loads.stage_orders_csv``, ``loads.stage_customers_json`` and
    ``loads.stage_customers_json_arrays`` return them; ``products`` are catalogue
    rows read from the workbooks (``loads.stage_products_workbooks``). Rejected
    input goes to ``quarantine_orders`` and ``quarantine_customers``; each
    staging table is replaced by its load, keeping its schema. For ``lenient``
    see :func:`run_gated_layers`. The stored marts are written as CSV folders under ``export_path``, if given,
    once all layers are built.
    """
    run_id = uuid.uuid4().hex
    loads.load_to_staging(store, orders[0], "stg_orders", orders[1], run_id)
    loads.load_to_staging(store, loads.nest_address(customers[0]), "stg_customers", customers[1], run_id)
    loads.load_to_staging(store, products, "stg_products", run_id=run_id)
    report = run_gated_layers(spark, store, run_id, raise_on_failure, lenient)
    if export_path and store.committed_in_run(MART_TABLES[-1], run_id):
        export_marts(store, export_path)
    return report


def export_marts(store: TableStore, path: str) -> None:
    """Write the stored marts as CSV folders of their names under ``path``."""
    for name in MART_TABLES:
        exports.write_csv(store.read(name), f"{path}/{name}")


def full_refresh(spark: SparkSession, staging: dict[str, DataFrame], store: TableStore,
                 run_id: str) -> DataFrame:
    """Ungated refresh that can be restarted with the same ``run_id``.

    Each table is committed once per run; a restarted run skips the tables
    already committed and rebuilds the rest, so an interruption at any point
    (even inside a write) leaves no partial or doubled table. Returns the
    row count of all nine tables.
    """
    counts = stage_tables(store, staging, run_id)
    counts += [(r["table_name"], r["row_count"]) for r in
               build_models(spark, store, run_id).collect()]
    counts += [(r["table_name"], r["row_count"]) for r in
               build_marts(spark, store, run_id).collect()]
    return _counts(spark, counts)
