"""Bringing the stored models and marts up to date with new loads, without a rebuild.

New loads name the orders, products and customers that may have changed. A model takes
in their rows (:mod:`starmart.plans.incremental`). A mart keeps the figures of every
day, product or customer that no changed order ever belonged to and recomputes the
others from the fact. Rolling sums, growth, ranks and quartiles depend on other rows, so
they are worked out again over the mart's figures: one row per day, product or customer,
not one per order.

An order's rows in all loads say where it belonged before and after the change. The marts
record the loads they have taken in apart from the models, so an update that stopped
between the two finishes the marts when it is run again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import parse_date
from starmart.plans import incremental, marts, models, refresh
from starmart.session import stored
from starmart.sources.store import TableStore

# The staging feeds, and the columns that say what a row of theirs may change.
FEEDS = {"order_feed": ["order_id", "order_date", "product_id", "customer_id"], "customer_feed": ["customer_id"],
         "catalog_sheets": ["product_id"]}
TABLE_KEYS = {"dim_customers": "customer_id", "dim_products": "product_id", "fact_orders": "order_id",
              "mart_daily_revenue": "order_date", "mart_top_products": "product_id", "mart_customer_ltv": "customer_id"}
MODEL_FEEDS = {"dim_customers": "customer_feed", "dim_products": "catalog_sheets", "fact_orders": "order_feed"}


def build_tables(spark: SparkSession, store: TableStore, feeds: dict[str, DataFrame]) -> None:
    """Build and store the six tables from all rows of the feeds, and record their loads as applied."""
    build = {"dim_customers": models.build_dim_customers, "dim_products": models.build_dim_products,
             "fact_orders": models.build_fact_orders}

    def write(name: str, feed: str) -> DataFrame:
        refresh.write_model(store, name, build[name](feeds[feed]))
        loads = incremental.loads_of(feeds[feed])
        incremental.record_loads(loads, store, f"{name}_loads")
        return loads

    loads = refresh.run_together({name: partial(write, name, feed) for name, feed in MODEL_FEEDS.items()})
    refresh.build_marts(spark, store)
    refresh.run_together({name: partial(incremental.record_loads, loads[name], store, f"marts_{feed}")
                          for name, feed in MODEL_FEEDS.items()})


def model_table(store: TableStore, name: str) -> incremental.MergedTable:
    """A stored model, to be read with the loads that came since it was written."""
    if name == "fact_orders":
        return incremental.fact_table(store)
    return incremental.latest_row_table(store, name, TABLE_KEYS[name])


def update_tables(spark: SparkSession, store: TableStore, feeds: dict[str, DataFrame]) -> DataFrame:
    """Take the loads not applied yet into the six stored tables; returns what changed.

    ``feeds`` holds the three staging feeds with all loads kept. Returns one row per table
    with its keys inserted, updated (any column differs), deleted and unchanged by this
    run; a run without new loads changes nothing. Afterwards each table equals the one
    built from all rows of the feeds; models are read through :func:`model_table`.
    """
    new = refresh.run_together({feed: partial(_new_rows, store, feeds[feed], feed) for feed in FEEDS})
    before = {name: model_table(store, name).read() for name in MODEL_FEEDS}
    before |= {name: store.read(name) for name in refresh.MART_TABLES}
    rows_before = {name: _row_count(store, name) for name in TABLE_KEYS}
    # The keys of the new rows that the models held before; all their other keys are new.
    known = refresh.run_together({name: partial(incremental.shared_keys, before[name], new[feed], TABLE_KEYS[name])
                                  for name, feed in MODEL_FEEDS.items()})
    merge = {"dim_customers": incremental.merge_customer_loads, "dim_products": incremental.merge_product_loads,
             "fact_orders": incremental.merge_order_loads}
    # Parts that wait from earlier runs may share more keys with their table.
    after = refresh.run_together({
        name: partial(merge[name], spark, store, feeds[feed], None if rows_before[name] is None else known[name])
        for name, feed in MODEL_FEEDS.items()})
    if not all(rows.isEmpty() for rows in new.values()):
        _update_marts(store, feeds["order_feed"].join(known["fact_orders"], "order_id", "left_semi"), new, after)
        for feed, rows in new.items():
            incremental.record_loads(rows, store, f"marts_{feed}")
    after |= {name: store.read(name) for name in refresh.MART_TABLES}
    changes = refresh.run_together({
        name: partial(count_changes, before[name], after[name], key, known.get(name), rows_before[name], _row_count(store, name))
        for name, key in TABLE_KEYS.items()})
    return spark.createDataFrame([(name, *counts) for name, counts in changes.items()],
                                 "table_name string, inserted long, updated long, deleted long, unchanged long")


def _row_count(store: TableStore, name: str) -> int | None:
    """The rows of a table as noted when it was stored, or None if loads came since."""
    return model_table(store, name).row_count() if name in MODEL_FEEDS else store.current_version(name)["row_count"]


def _new_rows(store: TableStore, rows: DataFrame, feed: str) -> DataFrame:
    """The ids and dates in the loads of a feed that the marts have not taken in yet."""
    return stored(incremental.new_loads(rows, store, f"marts_{feed}").select(*FEEDS[feed], "ingested_at"), f"new-{feed}")


def _update_marts(store: TableStore, known_orders: DataFrame, new: dict[str, DataFrame],
                  model: dict[str, DataFrame]) -> None:
    """Recompute what the new loads may have changed in each mart, and keep the rest.

    ``known_orders`` are the staged rows, of all loads, of the orders in ``new`` that were there before.
    """
    fact, (daily, products, customers) = model["fact_orders"], refresh.MART_TABLES
    # Wherever a changed order belongs or belonged, by any of its rows.
    columns = FEEDS["order_feed"]
    places = new["order_feed"].select(*columns).unionByName(stored(known_orders.select(*columns), "earlier-places"))

    def update_days() -> None:
        # One row per day, so the dates are few at any volume.
        dates = F.broadcast(places.select(parse_date("order_date").alias("order_date")).distinct())
        kept = store.read(daily).join(dates, "order_date", "left_anti").select(
            "order_date", "total_orders", "unique_customers", (F.col("gross_revenue") * 100).cast("long").alias("revenue_cents"),
            "units_sold")
        fresh = marts.daily_revenue_base(fact.join(dates, "order_date", "left_semi"))
        refresh.write_mart(store, daily, marts.daily_revenue_from_base(kept.unionByName(fresh)))

    def update_figures(name: str, key: str, feed: str, figures: Callable, finish: Callable, dimension: str) -> None:
        touched = places.select(key).union(new[feed].select(key)).distinct()
        fresh = figures(fact.join(touched, key, "left_semi"), model[dimension])
        kept = store.read(name).join(touched, key, "left_anti").select(fresh.columns)
        refresh.write_mart(store, name, finish(kept.unionByName(fresh)))

    refresh.run_together({
        daily: update_days,
        products: partial(update_figures, products, "product_id", "catalog_sheets", marts.product_figures,
                          marts.rank_products, "dim_products"),
        customers: partial(update_figures, customers, "customer_id", "customer_feed", marts.customer_figures,
                           marts.grade_customers, "dim_customers")})


def count_changes(before: DataFrame, after: DataFrame, key: str, touched: DataFrame | None = None,
                  total: int | None = None, now: int | None = None) -> tuple:
    """How many keys were inserted, updated, deleted and left unchanged.

    With ``touched``, only those of the earlier keys are compared; all others count as unchanged.
    ``total`` and ``now`` are the rows before and after, counted here if not known.
    """
    total = before.count() if total is None else total
    now = after.agg(F.count(key)).first()[0] if now is None else now
    if touched is not None:
        before, after = (rows.join(touched, key, "left_semi") for rows in (before, after))
    old = before.select(F.col(key).alias("old_key"), F.struct(*sorted(before.columns)).alias("old"))
    new = after.select(F.col(key).alias("new_key"), F.struct(*sorted(before.columns)).alias("new"))
    updated, deleted = old.join(new, F.col("old_key") == F.col("new_key"), "left").agg(
        F.count_if(F.col("new_key").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))),
        F.count_if(F.col("new_key").isNull())).first()
    return now - total + deleted, updated, deleted, total - updated - deleted
