"""Streaming jobs over the order feed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money, is_qualifying, price_is_valid, utc_date
from starmart.functions.cleaning import CANONICAL_STATUSES
from starmart.operators.dedup import latest_per_key
from starmart.plans.incremental import merge_fact_rows
from starmart.plans.models import type_order_rows
from starmart.schemas import ORDER_FEED
from starmart.sources.store import TableStore

# Rows count as on time when they arrive at most this many days after their order date.
ON_TIME_DAYS = 3


def feed_stream(spark: SparkSession, folder: str, table: str = "order_feed",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One feed table in ``folder``, single files or folders of part files, read as a stream."""
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _tag(checkpoint: str, batch_id: int) -> str:
    """Names a batch of one stream; streams with other checkpoints number theirs anew."""
    return f"{checkpoint}#batch-{batch_id}"


# --- fact -----------------------------------------------------------------------------

def stream_fact_orders(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Keep ``fact_orders`` current from the order stream; returns the stored fact.

    Each micro-batch is upserted with the month-scoped merge, so it rewrites
    only the order months its rows touch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if not store.committed_in_run("fact_orders", tag):
            typed = type_order_rows(latest_per_key(batch, "order_id"))
            merge_fact_rows(store, typed, run_id=tag)
    run_to_end(stream, handle, checkpoint)
    return store.read("fact_orders")


# --- daily revenue ----------------------------------------------------------------------

def _daily_totals(fact: DataFrame) -> DataFrame:
    return (fact.where(is_qualifying() & F.col("order_date").isNotNull())
            .groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.count_distinct("customer_id").alias("unique_customers"),
                 cents_to_money(F.sum(cents("total_price"))).alias("gross_revenue"),
                 F.sum("quantity").cast("long").alias("units_sold")))


def stream_daily_revenue(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Daily revenue from the order stream, each order counted through its current row.

    Per batch: the dates it touches (dates of its rows and of the stored rows
    they replace) are logged under the batch's tag; the fact is upserted
    with the month-scoped merge; the logged dates are recomputed from the
    merged fact and committed. A batch replayed after any of these steps
    skips the steps already committed and reads its dates from the log.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if store.committed_in_run("daily_revenue", tag):
            return
        if not store.committed_in_run("fact_orders", tag):
            new_rows = type_order_rows(latest_per_key(batch, "order_id"))
            dates = new_rows.select("order_date")
            if store.exists("fact_orders"):
                replaced = (store.read("fact_orders")
                            .join(new_rows.select("order_id"), "order_id", "left_semi"))
                dates = dates.unionByName(replaced.select("order_date"))
            store.append_log(dates.where(F.col("order_date").isNotNull()).distinct()
                             .withColumn("tag", F.lit(tag)), "daily_revenue_dates")
            merge_fact_rows(store, new_rows, run_id=tag)
        logged = store.read_log("daily_revenue_dates")
        if logged is None:
            return
        dates = logged.where(F.col("tag") == tag).select("order_date").distinct()
        fact = store.read("fact_orders")
        fresh = _daily_totals(fact.join(dates, "order_date", "left_semi"))
        if store.exists("daily_revenue"):
            kept = store.read("daily_revenue").join(dates, "order_date", "left_anti")
            fresh = kept.unionByName(fresh)
        store.write(fresh, "daily_revenue", key="order_date", run_id=tag)
    run_to_end(stream, handle, checkpoint)
    return store.read("daily_revenue")


# --- exact duplicates --------------------------------------------------------------------

def stream_drop_exact_duplicates(stream: DataFrame, store: TableStore,
                                 checkpoint: str) -> DataFrame:
    """Append each distinct feed row once to the stored table ``distinct_orders``.

    Copies share their load instant, so a batch is compared only with the stored
    rows of its span of loads, which Parquet statistics find without reading the
    rest. Loads may arrive in any order and at any distance.
    """
    columns = stream.columns

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if store.committed_in_run("distinct_orders", tag):
            return
        rows = batch.withColumn("stored", F.lit(False))
        if store.exists("distinct_orders"):
            first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
            loaded = F.col("ingested_at")
            known = store.read("distinct_orders").where(
                loaded.isNull() | loaded.between(F.lit(first), F.lit(last)))
            rows = rows.unionByName(known.withColumn("stored", F.lit(True)))
        # Grouping treats nulls as equal, which a join would not.
        new = rows.groupBy(*columns).agg(F.bool_or("stored").alias("stored")).where(~F.col("stored"))
        store.append(new.select(*columns), "distinct_orders", run_id=tag)

    run_to_end(stream, handle, checkpoint)
    return store.read("distinct_orders")


# --- per-load monitor ----------------------------------------------------------------------

def load_stats(rows: DataFrame) -> DataFrame:
    """Data-quality counters per load (distinct ``ingested_at``).

    Rows are dealt out by load and order first. Grouping them where they are read would hold all
    rows of a file part in one task's memory, as few are copies.
    """
    flag = price_is_valid()
    order_day = F.col("order_date").try_cast("date")
    n = F.col("_n")

    def rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, n).otherwise(0))

    dealt = rows.where(F.col("ingested_at").isNotNull()).repartition("ingested_at", "order_id")
    per_order = dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n")).groupBy("ingested_at", "order_id").agg(
        F.sum(n).alias("row_count"),
        F.sum(n - 1).alias("copy_rows"),
        rows_if(~flag).alias("invalid_price_rows"),
        rows_if(flag.isNull()).alias("null_flag_rows"),
        rows_if(F.col("order_date").isNull()).alias("null_date_rows"),
        rows_if(order_day < F.date_sub(utc_date("ingested_at"), 1)).alias("late_rows"),
        rows_if(F.coalesce(~F.col("status").isin(*CANONICAL_STATUSES), F.lit(True))).alias("noncanonical_status_rows"))
    return per_order.groupBy("ingested_at").agg(
        F.sum("row_count").alias("row_count"), F.count("order_id").alias("distinct_orders"),
        *[F.sum(c).alias(c) for c in per_order.columns[3:]])


def stream_load_monitor(stream: DataFrame, store: TableStore, checkpoint: str) -> DataFrame:
    """Per-load counters, kept current while rows of a load arrive.

    Each batch is appended to the stored table ``monitored_orders``; the counters of all loads
    in the batch's span are then counted anew from all of their rows. Loads may come in
    any order, in pieces, and again after others: only the span of loads in the batch is
    read back, which Parquet statistics find without reading the rest.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if store.committed_in_run("load_stats", tag):
            return
        first, last = batch.agg(F.min("ingested_at"), F.max("ingested_at")).first()
        if first is None:
            return
        if not store.committed_in_run("monitored_orders", tag):
            store.append(batch, "monitored_orders", run_id=tag)
        # Picking the batch's own loads by a join would bring all rows of a load into one task.
        in_span = F.col("ingested_at").between(F.lit(first), F.lit(last))
        stats = load_stats(store.read("monitored_orders").where(in_span))
        if store.exists("load_stats"):
            stats = store.read("load_stats").where(~in_span).unionByName(stats)
        store.write(stats, "load_stats", key="ingested_at", run_id=tag)

    run_to_end(stream, handle, checkpoint)
    return store.read("load_stats")


# --- on-time counts ---------------------------------------------------------------------------

def stream_on_time_order_counts(stream: DataFrame, store: TableStore, checkpoint: str,
                                on_time_days: int = ON_TIME_DAYS) -> DataFrame:
    """Per order date: on-time rows, distinct on-time orders, and late rows (counted, dropped).

    Row counts are added up per batch. Distinct on-time orders are kept as
    (date, order) pairs only while a date can still receive on-time rows;
    once the stream's latest arrival date is more than ``on_time_days``
    after a date, that date is final: its distinct count is stored and its
    pairs are dropped. Dates still open when the stream ends are finalised
    then.
    """
    def classify(rows: DataFrame) -> DataFrame:
        order_day = F.col("order_date").cast("date")
        arrived = utc_date("ingested_at")
        return (rows.where(F.col("order_date").isNotNull())
                .select(order_day.alias("order_date"), "order_id", arrived.alias("arrived"),
                        (arrived <= F.date_add(order_day, on_time_days)).alias("on_time")))

    def finalise(pairs: DataFrame, tag: str) -> None:
        done = pairs.groupBy("order_date").agg(F.count(F.lit(1)).alias("on_time_orders"))
        if not store.committed_in_run("final_days", tag):
            if store.exists("final_days"):
                done = store.read("final_days").unionByName(done)
            store.write(done, "final_days", key="order_date", run_id=tag)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tag = _tag(checkpoint, batch_id)
        if store.committed_in_run("open_pairs", tag):
            return
        rows = classify(batch)
        counts = rows.groupBy("order_date").agg(
            F.count_if("on_time").alias("on_time_rows"),
            F.count_if(~F.col("on_time")).alias("late_rows"))
        if not store.committed_in_run("day_counts", tag):
            if store.exists("day_counts"):
                counts = store.read("day_counts").unionByName(counts)
            store.write(counts.groupBy("order_date").agg(
                F.sum("on_time_rows").alias("on_time_rows"),
                F.sum("late_rows").alias("late_rows")), "day_counts", key="order_date",
                run_id=tag)
        pairs = rows.where("on_time").select("order_date", "order_id")
        if store.exists("open_pairs"):
            pairs = store.read("open_pairs").unionByName(pairs)
        pairs = pairs.distinct()
        newest = batch.agg(F.max(utc_date("ingested_at"))).first()[0]
        if newest is None:
            return
        cutoff = F.date_sub(F.lit(newest), on_time_days)
        finalise(pairs.where(F.col("order_date") < cutoff), tag)
        store.write(pairs.where(F.col("order_date") >= cutoff), "open_pairs", run_id=tag)

    run_to_end(stream, handle, checkpoint)
    return on_time_view(store)


def on_time_view(store: TableStore) -> DataFrame:
    """Counts per order date: final days as stored, open days counted from their pairs.

    Open days stay open in storage, so a restarted stream can still add
    on-time rows to them.
    """
    counts = store.read("day_counts")
    orders = []
    if store.exists("final_days"):
        orders.append(store.read("final_days"))
    if store.exists("open_pairs"):
        orders.append(store.read("open_pairs").groupBy("order_date")
                      .agg(F.count(F.lit(1)).alias("on_time_orders")))
    finals = orders[0] if orders else None
    for extra in orders[1:]:
        finals = finals.unionByName(extra)
    if finals is None:
        finals = counts.select("order_date", F.lit(0).cast("long").alias("on_time_orders"))
    return (counts.join(finals, "order_date", "left")
            .select("order_date", F.col("on_time_rows").cast("long"),
                    F.coalesce("on_time_orders", F.lit(0)).cast("long").alias("on_time_orders"),
                    F.col("late_rows").cast("long")))
