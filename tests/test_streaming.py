"""Streaming jobs: many micro-batches and a restart give the batch results."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import marts
from starmart.sources.store import TableStore
from starmart.streaming import orders as so
from tests.conftest import sf_dir

PARTS = 6


def _split_feed(src_folder: str, dest: str, parts: int = PARTS) -> list[str]:
    """Write the order feed as time-ordered files, each a slice of whole or split loads."""
    table = pq.read_table(os.path.join(src_folder, "order_feed.parquet"))
    table = table.sort_by("ingested_at")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"order_feed_{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def feed_parts(tmp_path_factory):
    src = tmp_path_factory.mktemp("feed-src")
    _split_feed(sf_dir("sf0.01"), str(src))
    return str(src)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _run(spark, tmp_path, feed_parts, job, restart=False):
    store = TableStore(spark, str(tmp_path / "store"))
    ck = str(tmp_path / "ck")
    live = tmp_path / "live"
    live.mkdir()
    names = sorted(os.listdir(feed_parts))
    first = names[:3] if restart else names
    for n in first:
        os.link(os.path.join(feed_parts, n), live / n)
    out = job(so.feed_stream(spark, str(live), max_files_per_trigger=1), store, ck)
    if restart:
        # Stop after three files, then restart on the same checkpoint with the rest.
        for n in names[3:]:
            os.link(os.path.join(feed_parts, n), live / n)
        out = job(so.feed_stream(spark, str(live), max_files_per_trigger=1),
                  TableStore(spark, str(tmp_path / "store")), ck)
    return out


@pytest.mark.parametrize("restart", [False, True])
def test_stream_fact_equals_batch_fact(spark, tmp_path, feed_parts, restart):
    got = _run(spark, tmp_path, feed_parts, so.stream_fact_orders, restart)
    assert _same(got, jobs.fact(spark, sf_dir("sf0.01")))


@pytest.mark.parametrize("restart", [False, True])
def test_stream_daily_revenue_equals_mart(spark, tmp_path, feed_parts, restart):
    got = _run(spark, tmp_path, feed_parts, so.stream_daily_revenue, restart)
    want = marts.build_mart_daily_revenue(jobs.fact(spark, sf_dir("sf0.01"))).select(
        "order_date", "total_orders", "unique_customers", "gross_revenue", "units_sold")
    assert _same(got, want)


@pytest.mark.parametrize("restart", [False, True])
def test_stream_distinct_rows(spark, tmp_path, feed_parts, restart):
    got = _run(spark, tmp_path, feed_parts, so.stream_drop_exact_duplicates, restart)
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "order_feed.parquet"))
    assert got.count() == feed.distinct().count() and _same(got, feed.distinct())


def test_stream_distinct_rows_newest_first_and_delivered_twice(spark, tmp_path, feed_parts):
    live = tmp_path / "live"
    live.mkdir()
    for i, name in enumerate(sorted(os.listdir(feed_parts), reverse=True) * 2):
        target = live / f"order_feed_{i:03d}.parquet"
        target.write_bytes(open(os.path.join(feed_parts, name), "rb").read())
        os.utime(target, (time.time() + i, time.time() + i))
    got = so.stream_drop_exact_duplicates(
        so.feed_stream(spark, str(live), max_files_per_trigger=1),
        TableStore(spark, str(tmp_path / "store")), str(tmp_path / "ck"))
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "order_feed.parquet"))
    assert got.count() == feed.distinct().count() and _same(got, feed.distinct())


def test_two_streams_fill_one_stored_fact(spark, tmp_path, feed_parts):
    store = TableStore(spark, str(tmp_path / "store"))
    names = sorted(os.listdir(feed_parts))
    for part, chosen in (("a", names[:3]), ("b", names[3:])):
        live = tmp_path / part
        live.mkdir()
        for name in chosen:
            os.link(os.path.join(feed_parts, name), live / name)
        got = so.stream_fact_orders(so.feed_stream(spark, str(live)), store,
                                    str(tmp_path / f"ck-{part}"))
    assert _same(got, jobs.fact(spark, sf_dir("sf0.01")))


def test_stream_load_monitor_matches_batch_stats(spark, tmp_path, feed_parts):
    got = _run(spark, tmp_path, feed_parts, so.stream_load_monitor)
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "order_feed.parquet"))
    assert _same(got, so.load_stats(feed))


def test_load_stats_group_no_rows_before_dealing_them_out(spark):
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "order_feed.parquet"))
    plan = so.load_stats(feed)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.rindex("Exchange"):]


def test_load_monitor_counts_rows_that_come_after_later_loads(spark, tmp_path):
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "order_feed.parquet"))
    store = TableStore(spark, str(tmp_path / "store"))
    # Every load comes in two pieces, the second after all other loads.
    for half in (0, 1):
        piece = feed.where(F.pmod(F.xxhash64("order_id"), F.lit(2)) == half)
        piece.coalesce(1).write.parquet(str(tmp_path / f"half{half}" / "order_feed.parquet"))
        stream = so.feed_stream(spark, str(tmp_path / f"half{half}"))
        got = so.stream_load_monitor(stream, store, str(tmp_path / f"ck{half}"))
    assert _same(got, so.load_stats(feed))


@pytest.mark.parametrize("restart", [False, True])
def test_stream_on_time_counts_match_batch(spark, tmp_path, feed_parts, restart):
    got = _run(spark, tmp_path, feed_parts, so.stream_on_time_order_counts, restart)
    feed = spark.read.parquet(os.path.join(sf_dir("sf0.01"), "order_feed.parquet"))
    day = F.col("order_date").cast("date")
    arrived = F.to_date(F.col("ingested_at"))
    rows = feed.where(F.col("order_date").isNotNull()).select(
        day.alias("order_date"), "order_id", (arrived <= F.date_add(day, 3)).alias("on_time"))
    want = rows.groupBy("order_date").agg(
        F.count_if("on_time").alias("on_time_rows"),
        F.count_distinct(F.when(F.col("on_time"), F.col("order_id"))).alias("on_time_orders"),
        F.count_if(~F.col("on_time")).alias("late_rows"))
    assert _same(got, want)
