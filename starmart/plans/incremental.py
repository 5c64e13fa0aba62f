"""Incremental maintenance: merging new loads into stored tables.

Loads are merged on read (:class:`MergedTable`): a load is appended as a part of its
own, which costs as much as the load has rows, and reading picks each key's row among
the stored table and the parts since. Once the parts hold a fair share of the rows they
are folded into the table. A load that arrives late is one more part: its rows lose
against newer ones, as they would in a full build.

Applied loads are recorded in a log next to the table, after their rows are committed.
A restart resumes with the loads that are not recorded, and rows appended twice because
their record was lost change nothing. Loads without an instant count as one load.

Customer versions depend on all loads of a customer, so a history part holds the whole
history of the customers that its loads touch, rebuilt from the feed.

The streaming jobs keep the order fact by order month instead and rewrite the months
that a batch touches (:func:`merge_fact_rows`).
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.dedup import first_per_key, latest_per_key
from starmart.plans import marts
from starmart.plans.history import CUSTOMER_TRACKED, versions
from starmart.plans.models import DIMENSION_REGION, clean_customer_rows, clean_product_rows, type_order_rows
from starmart.session import stored as written
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

# Fact columns in staged order, used for the tie rule on typed rows (the ISO
# date orders like its text; the derived price flag takes no part).
FACT_TIE_COLUMNS = ["customer_id", "product_id", "quantity", "unit_price", "total_price",
                    "order_date", "status"]

# Parts are folded into their table once they hold this share of its rows.
FOLD_SHARE = 0.1


def _fact_order() -> list[Column]:
    return ([F.col("ingested_at").desc_nulls_first()]
            + [F.col(c).asc_nulls_last() for c in FACT_TIE_COLUMNS])


def merge_latest(current: DataFrame | None, new_rows: DataFrame, key: str,
                 order: list[Column]) -> DataFrame:
    """Stored rows with ``new_rows`` merged in: per key, the first row in ``order``."""
    if current is None:
        return first_per_key(new_rows, key, order)
    changed = new_rows.select(key).distinct()
    untouched = current.join(changed, key, "left_anti")
    touched = current.join(changed, key, "left_semi").unionByName(new_rows)
    return untouched.unionByName(first_per_key(touched, key, order))


def shared_keys(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The keys of ``stored`` that ``new`` has too, found by comparing the keys alone.

    Most rows of new loads are new orders, so these keys are few next to either side. They are
    kept in a file whose size Spark knows: joining whole rows with them then moves no row.
    """
    found = stored.select(key).join(new.select(key).hint("shuffle_hash"), key, "left_semi")
    return written(found.distinct(), "shared-keys")


# --- merge on read ------------------------------------------------------------------------

@dataclass
class MergedTable:
    """A stored table and the parts appended to it since it was last folded.

    ``resolve`` gets all rows of the keys that the parts touch, from the table (``part``
    is -1) and from the parts (numbered as they came), and returns the current ones.
    ``unique`` is the key that the table is checked for when it is folded, and ``cluster_by``
    the columns that its tasks then sort their rows by, if not the key.
    """

    store: TableStore
    name: str
    key: str
    unique: list[str]
    resolve: Callable[[DataFrame], DataFrame]
    cluster_by: list[str] | None = None

    @property
    def parts(self) -> str:
        return f"{self.name}_parts"

    def _recent(self) -> tuple[list[int], int]:
        """The parts not folded yet, and their rows."""
        stored = self.store.current_version(self.parts)
        if stored is None:
            return [], 0
        base = self.store.current_version(self.name)
        folded = (base["run_id"] or "") if base else ""
        first = int(folded.removeprefix("parts-")) if folded.startswith("parts-") else 0
        manifest = json.loads(stored["manifest"])
        recent = [int(part) for part in manifest if int(part) >= first]
        return sorted(recent), sum(manifest[str(part)]["rows"] for part in recent)

    def append(self, rows: DataFrame) -> int:
        """Add the rows of new loads as a part of their own; returns how many there were."""
        return self.store.append(rows, self.parts)

    def read(self) -> DataFrame:
        """The table as of all its parts; only the keys that the parts touch are compared."""
        recent, _ = self._recent()
        if not recent:
            return self.store.read(self.name)
        rows = self._part_rows(recent)
        if not self.store.exists(self.name):
            return self.resolve(rows).drop("part")
        return self._merged(rows, rows.select(self.key).distinct())

    def _merged(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """The stored table with the parts' ``rows``, which share only ``keys`` with it."""
        stored = self.store.read(self.name)
        touched = stored.join(keys, self.key, "left_semi").withColumn("part", F.lit(-1))
        untouched = stored.join(keys, self.key, "left_anti")
        return untouched.unionByName(self.resolve(touched.unionByName(rows)).drop("part"))

    def _part_rows(self, parts: list[int]) -> DataFrame:
        return self.store.read_partitions(self.parts, parts).withColumn("part", self._part_number())

    @staticmethod
    def _part_number() -> Column:
        """A row's part, from the folder that holds its file."""
        return F.regexp_extract(F.col("_metadata.file_path"), "/part=([0-9]+)/", 1).cast("int")

    def row_count(self) -> int | None:
        """The table's rows as stored, or None while parts wait to be folded."""
        recent, _ = self._recent()
        return None if recent else self.store.current_version(self.name)["row_count"]

    def fold(self, shared: DataFrame | None = None) -> None:
        """Write the table anew with its parts merged in, if they hold enough of its rows.

        ``shared`` holds at least the keys that both the table and the parts have, if known.
        """
        recent, rows = self._recent()
        stored = self.store.current_version(self.name)
        if recent and (stored is None or rows >= FOLD_SHARE * stored["row_count"]):
            if stored is None:
                self.replace(self.read())
            else:
                new = self._part_rows(recent)
                if shared is None:
                    shared = shared_keys(self.store.read(self.name), new, self.key)
                self.replace(self._merged(new, shared))
            log.info("folded %d parts into %s", len(recent), self.name)

    def replace(self, rows: DataFrame) -> None:
        """Write the table anew; the parts so far count as merged in."""
        stored = self.store.current_version(self.parts)
        parts = len(json.loads(stored["manifest"])) if stored else 0
        self.store.write(rows, self.name, key=self.unique, cluster_by=self.cluster_by or self.unique,
                         run_id=f"parts-{parts}")


def latest_row_table(store: TableStore, name: str, key: str, order: list[Column] | None = None,
                     cluster_by: list[str] | None = None) -> MergedTable:
    """A table with one row per key: the one of the latest load."""
    order = order or [F.col("ingested_at").desc_nulls_first()]
    return MergedTable(store, name, key, [key], lambda rows: first_per_key(rows, key, order), cluster_by)


def fact_table(store: TableStore) -> MergedTable:
    """The stored order fact, laid out by date as a full build lays it out."""
    return latest_row_table(store, "fact_orders", "order_id", _fact_order(), ["order_date", "order_id"])


def history_table(store: TableStore) -> MergedTable:
    """The stored customer history: a customer's last part replaces all earlier versions."""
    def newest(rows: DataFrame) -> DataFrame:
        last = F.max("part").over(Window.partitionBy("customer_id"))
        return rows.withColumn("last", last).where("part = last").drop("last")

    return MergedTable(store, "customer_history", "customer_id", ["customer_id", "version"], newest)


def new_loads(feed: DataFrame, store: TableStore, log_name: str) -> DataFrame:
    """The rows of ``feed`` from loads not recorded as applied yet."""
    applied = store.read_log(log_name)
    if applied is None:
        return feed
    applied = applied.select(F.col("ingested_at").alias("applied_at")).distinct()
    return feed.join(applied, F.col("ingested_at").eqNullSafe(F.col("applied_at")), "left_anti")


def loads_of(rows: DataFrame) -> DataFrame:
    """The instants of the loads that ``rows`` come from, found once and stored."""
    return written(rows.select("ingested_at").distinct(), "loads")


def record_loads(rows: DataFrame, store: TableStore, log_name: str) -> None:
    """Record the loads of ``rows`` as applied."""
    store.append_log(rows.select("ingested_at").distinct(), log_name)


def _merge(table: MergedTable, feed: DataFrame, prepare: Callable[[DataFrame], DataFrame],
           shared: DataFrame | None = None) -> DataFrame:
    """Append what ``prepare`` makes of the loads not applied yet, record them and fold if due."""
    log_name = f"{table.name}_loads"
    pending = new_loads(feed, table.store, log_name)
    loads = loads_of(pending)
    if not loads.isEmpty():
        table.append(prepare(pending))
        record_loads(loads, table.store, log_name)
        table.fold(shared)
    return table.read()


def merge_order_loads(spark: SparkSession, store: TableStore, order_feed: DataFrame,
                      shared: DataFrame | None = None) -> DataFrame:
    """Merge every unapplied load of ``order_feed`` into the stored ``fact_orders``.

    Each load's own row of an order is kept until it is read, so loads that are merged
    together give what merging them one at a time gives, in any order. ``shared`` is for
    :meth:`MergedTable.fold`.
    """
    return _merge(fact_table(store), order_feed, lambda pending: type_order_rows(
        latest_per_key(pending, ["order_id", "ingested_at"])), shared)


def merge_customer_loads(spark: SparkSession, store: TableStore, customer_feed: DataFrame,
                         shared: DataFrame | None = None) -> DataFrame:
    """Merge every unapplied load of ``customer_feed`` into the stored ``dim_customers``.

    A load's row of a customer is chosen by the full tie rule on the raw records, then
    cleaned; among loads the newest wins. ``shared`` is for :meth:`MergedTable.fold`.
    """
    return _merge(latest_row_table(store, "dim_customers", "customer_id"), customer_feed,
                  lambda pending: clean_customer_rows(latest_per_key(pending, ["customer_id", "ingested_at"])), shared)


def merge_product_loads(spark: SparkSession, store: TableStore, catalog_sheets: DataFrame,
                        shared: DataFrame | None = None) -> DataFrame:
    """Merge every unapplied load of ``catalog_sheets`` into the stored ``dim_products``.

    ``shared`` is for :meth:`MergedTable.fold`.
    """
    def rows(pending: DataFrame) -> DataFrame:
        sheet = pending.where(F.col("region") == DIMENSION_REGION)
        return clean_product_rows(latest_per_key(sheet, ["product_id", "ingested_at"]))

    return _merge(latest_row_table(store, "dim_products", "product_id"), catalog_sheets, rows, shared)


def merge_customer_history(spark: SparkSession, store: TableStore, customer_feed: DataFrame) -> DataFrame:
    """Merge every unapplied load of ``customer_feed`` into the stored ``customer_history``.

    The customers that the loads touch get their versions rebuilt from all of their
    loads, so a load that arrives late opens and closes versions where it belongs.
    """
    def renewed(pending: DataFrame) -> DataFrame:
        rows = customer_feed.join(pending.select("customer_id").distinct(), "customer_id", "left_semi")
        return versions(clean_customer_rows(latest_per_key(rows, ["customer_id", "ingested_at"])),
                        ["customer_id"], CUSTOMER_TRACKED)

    return _merge(history_table(store), customer_feed, renewed)


# --- the fact by order month ----------------------------------------------------------------

# Partition column of the stored fact: months since 1970-01 of order_date, -1 when null.
MONTH_PART = "order_month"


def month_part(date_col: str = "order_date") -> Column:
    """The fact's storage partition of a row: its order month as an integer."""
    months = F.months_between(F.trunc(F.col(date_col), "month"),
                              F.lit("1970-01-01").cast("date")).cast("int")
    return F.coalesce(months, F.lit(-1))


def merge_fact_rows(store: TableStore, typed: DataFrame, run_id: str | None = None) -> int:
    """Upsert typed fact rows into the stored ``fact_orders``, rewriting touched months only.

    The months to rewrite are those of the new rows and those already
    holding any of their orders (found by scanning two columns of the
    fact). Within them the tie rule picks each order's row; every other
    month keeps its files. Returns the rows written.
    """
    order = _fact_order()
    if not store.exists("fact_orders"):
        first = first_per_key(typed, "order_id", order)
        return store.write_partitioned(_by_month(first), "fact_orders", MONTH_PART,
                                       key="order_id", run_id=run_id)
    current = store.read("fact_orders")
    keys = typed.select("order_id").distinct()
    holding = (current.select("order_id", month_part().alias(MONTH_PART))
               .join(keys, "order_id", "left_semi").select(MONTH_PART))
    # One value per touched month comes back to the driver.
    months = [r[0] for r in holding.union(typed.select(month_part().alias(MONTH_PART)))
              .distinct().collect()]
    scoped = store.read_partitions("fact_orders", months)
    merged = merge_latest(scoped, typed, "order_id", order)
    return store.replace_partitions(_by_month(merged), "fact_orders", MONTH_PART, months,
                                    key="order_id", run_id=run_id)


def _by_month(rows: DataFrame) -> DataFrame:
    """Rows with their month, range-partitioned on (month, order): each task writes a
    contiguous run of months, and a very large month is split over several tasks."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.withColumn(MONTH_PART, month_part())
            .repartitionByRange(n, F.col(MONTH_PART), F.col("order_id")))


def refresh_daily_range(store: TableStore, fact: DataFrame, start, end) -> DataFrame:
    """Recompute the stored daily mart's rows from ``start`` to ``end`` (inclusive).

    Only the range's orders are aggregated; the rolling sum and the growth
    figure reach back through the six stored rows before ``start``. Rows
    outside the range are kept as stored. Returns the range's new rows.
    """
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    stored = store.read("mart_daily_revenue")
    in_range = fact.where(F.col("order_date").between(lo, hi))
    fresh = marts.daily_revenue_base(in_range)
    lead_in = (stored.where(F.col("order_date") < lo)
               .orderBy(F.col("order_date").desc()).limit(marts.ROLLING_ROWS - 1)
               .select("order_date", "total_orders", "unique_customers",
                       (F.col("gross_revenue") * 100).cast("long").alias("revenue_cents"),
                       "units_sold"))
    recomputed = (marts.daily_revenue_from_base(lead_in.unionByName(fresh))
                  .where(F.col("order_date").between(lo, hi)))
    kept = stored.where(~F.col("order_date").between(lo, hi))
    store.write(kept.unionByName(recomputed), "mart_daily_revenue", key="order_date",
                sort_by=["order_date"])
    return store.read("mart_daily_revenue").where(F.col("order_date").between(lo, hi))
