"""Incremental merges: single loads, batches, reapplied loads and restarts equal full builds."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.operators.dedup import latest_per_key
from starmart.plans import history, incremental, marts, models, refresh, updates
from starmart.schemas import ORDER_FEED
from starmart.sources.store import TableStore
from starmart.sources.tables import read_staging
from tests.conftest import sf_dir

# Made-up order loads: a status change, a tie inside one load, nulls, an exact copy.
ROWS = [
    ("O1", "C1", "P1", 1, 10.0, 10.0, "2024-01-01", "completed", "2024-01-02 06:00:00"),
    ("O2", "C2", "P2", 2, 5.0, 10.0, "2024-01-01", "completed", "2024-01-02 06:00:00"),
    ("O1", "C1", "P1", 1, 10.0, 10.0, "2024-01-01", "returned", "2024-01-05 06:00:00"),
    ("O3", None, "P1", None, 3.0, 3.0, None, "Completed", "2024-01-05 06:00:00"),
    ("O3", "C3", "P1", 1, 3.0, 3.0, "2024-01-04", "completed", "2024-01-05 06:00:00"),
    ("O2", "C2", "P2", 2, 5.0, 10.01, "2024-01-01", "completed", "2024-01-09 06:00:00"),
    ("O2", "C2", "P2", 2, 5.0, 10.01, "2024-01-01", "completed", "2024-01-09 06:00:00"),
    ("O4", "C1", "P3", 3, 1.5, 4.5, "2024-01-08", "cancelled", "2024-01-09 06:00:00"),
]


@pytest.fixture
def feed(spark):
    df = spark.createDataFrame(
        ROWS, "order_id string, customer_id string, product_id string, quantity long, "
              "unit_price double, total_price double, order_date string, status string, ts string")
    return df.withColumn("ingested_at", F.col("ts").cast("timestamp")).select(
        *ORDER_FEED.fieldNames())


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _loads(feed):
    """The feed's loads one by one, oldest first."""
    times = [r[0] for r in feed.select("ingested_at").distinct().orderBy("ingested_at").collect()]
    return [feed.where(F.col("ingested_at").eqNullSafe(F.lit(t))) for t in times]


@pytest.mark.parametrize("fold_share, step", [(0.0, 1), (10.0, -1)])
def test_merging_load_by_load_in_any_order_equals_full_build(spark, feed, tmp_path, monkeypatch, fold_share, step):
    monkeypatch.setattr(incremental, "FOLD_SHARE", fold_share)
    # A made-up load without an instant: one new order and one known one.
    timeless = feed.where("order_id in ('O1', 'O4')").withColumn("ingested_at", F.lit(None).cast("timestamp")).withColumn(
        "order_id", F.regexp_replace("order_id", "O4", "O8")).distinct()
    everything = feed.unionByName(timeless)
    store = TableStore(spark, str(tmp_path / "wh"))
    for load in _loads(everything)[::step]:
        got = incremental.merge_order_loads(spark, store, load)
    assert _same(got, models.build_fact_orders(everything))


def test_reapplied_load_changes_nothing_and_restart_resumes(spark, feed, tmp_path):
    root = str(tmp_path / "wh")
    early = feed.where(F.col("ingested_at") < "2024-01-06")
    incremental.merge_order_loads(spark, TableStore(spark, root), early)
    # A new process resumes: only the unapplied load is merged.
    store = TableStore(spark, root)
    assert incremental.new_loads(feed, store, "fact_orders_loads").select("ingested_at").distinct().count() == 1
    got = incremental.merge_order_loads(spark, store, feed)
    want = models.build_fact_orders(feed)
    assert _same(got, want)
    # A load whose record was lost is appended again and changes nothing.
    load = feed.where(F.col("ingested_at") == "2024-01-05 06:00:00")
    fact = incremental.fact_table(store)
    fact.append(models.type_order_rows(latest_per_key(load, "order_id")))
    assert _same(fact.read(), want)


def test_customer_merge_equals_dimension(spark, tmp_path):
    path = sf_dir("sf0.001")
    store = TableStore(spark, str(tmp_path / "wh"))
    feed = spark.read.parquet(f"{path}/customer_feed.parquet")
    got = incremental.merge_customer_loads(spark, store, feed)
    assert _same(got, models.build_dim_customers(feed))


def test_customer_history_grows_load_by_load(spark, tmp_path):
    # Made-up customer loads: a change, a return to the old value, an unchanged repeat, a null.
    loads = [("C1", "Ann", "01"), ("C2", "Bo", "01"), ("C1", "Anna", "02"), ("C1", "Ann", "03"),
             ("C2", "Bo", "03"), ("C2", None, "04"), ("C3", "Cy", "04"), ("C1", "Ann", "05")]
    feed = spark.createDataFrame(
        [(c, n, f"2024-01-{d} 06:00:00") for c, n, d in loads],
        "customer_id string, name string, ts string").select(
        "customer_id", "name", F.lit(" A@example.com").alias("email"), F.lit("1").alias("phone"),
        F.struct(*[F.lit("x").alias(c) for c in ("street", "city", "state", "zip", "country")])
        .alias("address"), F.lit("2023-05-01T08:00:00").alias("created_at"),
        F.col("ts").cast("timestamp").alias("ingested_at"))
    want = history.customer_scd2_history(feed)
    assert want.count() == 6
    # Load by load, in time order and with the second load arriving last.
    first, second, *rest = _loads(feed)
    for name, order in (("on-time", [first, second, *rest]), ("late", [first, *rest, second])):
        store = TableStore(spark, str(tmp_path / name))
        arrived = None
        for load in order:
            arrived = load if arrived is None else arrived.unionByName(load)
            got = incremental.merge_customer_history(spark, store, arrived)
        assert _same(got, want)
        assert _same(incremental.merge_customer_history(spark, store, feed), want)


def test_range_refresh_equals_full_rebuild(spark):
    path = sf_dir("sf0.01")
    full = marts.build_mart_daily_revenue(jobs.fact(spark, path))
    got = jobs.refresh_daily_mart_range(spark, path)
    want = full.where(F.col("order_date").between("2024-06-01", "2024-06-30"))
    assert _same(got, want)


def test_merge_rewrites_only_touched_months(spark, feed, tmp_path):
    import json
    store = TableStore(spark, str(tmp_path / "wh"))
    february = spark.createDataFrame(
        [("O7", "C2", "P1", 1, 4.0, 4.0, "2024-02-10", "completed", "2024-02-11 06:00:00")],
        "order_id string, customer_id string, product_id string, quantity long, "
        "unit_price double, total_price double, order_date string, status string, ts string"
    ).withColumn("ingested_at", F.col("ts").cast("timestamp")).drop("ts")
    base = feed.unionByName(february)
    incremental.merge_fact_rows(store, models.type_order_rows(
        latest_per_key(base, "order_id")))
    before = json.loads(store.current_version("fact_orders")["manifest"])
    # Made-up later load: one January order changes and one March order is new.
    later = spark.createDataFrame(
        [("O1", "C1", "P1", 1, 10.0, 10.0, "2024-01-01", "cancelled", "2024-03-05 06:00:00"),
         ("O9", "C2", "P2", 1, 2.0, 2.0, "2024-03-04", "completed", "2024-03-05 06:00:00")],
        "order_id string, customer_id string, product_id string, quantity long, "
        "unit_price double, total_price double, order_date string, status string, ts string"
    ).withColumn("ingested_at", F.col("ts").cast("timestamp")).drop("ts")
    incremental.merge_fact_rows(store, models.type_order_rows(later))
    after = json.loads(store.current_version("fact_orders")["manifest"])
    jan = str(54 * 12)
    mar = str(54 * 12 + 2)
    untouched = [m for m in before if m != jan]
    assert untouched and all(after[m] == before[m] for m in untouched)
    assert after[jan]["version"] != before[jan]["version"] and mar in after
    assert _same(store.read("fact_orders"), models.build_fact_orders(base.unionByName(later)))
    assert str(54 * 12 + 1) in untouched


def test_updated_tables_equal_a_rebuild_and_changes_are_counted(spark, tmp_path):
    feeds = read_staging(spark, sf_dir("sf0.001"))
    early = F.col("ingested_at") < "2024-06-01"
    store, full = TableStore(spark, str(tmp_path / "wh")), TableStore(spark, str(tmp_path / "full"))
    updates.build_tables(spark, store, {name: feed.where(early) for name, feed in feeds.items()})
    before = {name: {r[key]: r for r in store.read(name).collect()} for name, key in updates.TABLE_KEYS.items()}
    report = {r.table_name: r for r in updates.update_tables(spark, store, feeds).collect()}
    updates.build_tables(spark, full, feeds)
    for name, key in updates.TABLE_KEYS.items():
        now = updates.model_table(store, name).read() if name in updates.MODEL_FEEDS else store.read(name)
        assert _same(now, full.read(name)), name
        old, new = before[name], {r[key]: r for r in now.collect()}
        counts = (len(new.keys() - old.keys()), sum(k in new and new[k] != r for k, r in old.items()),
                  len(old.keys() - new.keys()), sum(k in new and new[k] == r for k, r in old.items()))
        assert tuple(report[name][1:]) == counts, name
    again = updates.update_tables(spark, store, feeds).collect()
    assert all((r.inserted, r.updated, r.deleted) == (0, 0, 0) for r in again)


def test_update_finishes_marts_that_an_interrupted_one_left(spark, tmp_path):
    feeds = read_staging(spark, sf_dir("sf0.001"))
    early = F.col("ingested_at") < "2024-06-01"
    store, full = TableStore(spark, str(tmp_path / "wh")), TableStore(spark, str(tmp_path / "full"))
    updates.build_tables(spark, store, {name: feed.where(early) for name, feed in feeds.items()})
    # The orders got into the fact, but the marts were not reached.
    incremental.merge_order_loads(spark, store, feeds["order_feed"])
    updates.update_tables(spark, store, feeds)
    updates.build_tables(spark, full, feeds)
    for name in refresh.MART_TABLES:
        assert _same(store.read(name), full.read(name)), name


def test_update_compares_each_models_keys_once(spark, tmp_path, monkeypatch):
    feeds = read_staging(spark, sf_dir("sf0.001"))
    store = TableStore(spark, str(tmp_path / "wh"))
    updates.build_tables(spark, store, {name: feed.where("ingested_at < '2024-06-01'") for name, feed in feeds.items()})
    compared, find = [], incremental.shared_keys
    monkeypatch.setattr(incremental, "shared_keys", lambda stored, new, key: compared.append(key) or find(stored, new, key))
    updates.update_tables(spark, store, feeds)
    assert sorted(compared) == ["customer_id", "order_id", "product_id"]


def test_update_folds_in_rows_that_waited_since_an_earlier_one(spark, tmp_path):
    feeds = read_staging(spark, sf_dir("sf0.001"))
    store, full = TableStore(spark, str(tmp_path / "wh")), TableStore(spark, str(tmp_path / "full"))
    updates.build_tables(spark, store, {name: feed.where("ingested_at < '2024-06-01'") for name, feed in feeds.items()})
    updates.update_tables(spark, store, {name: feed.where("ingested_at < '2024-06-12'") for name, feed in feeds.items()})
    assert updates.model_table(store, "fact_orders").row_count() is None
    updates.update_tables(spark, store, feeds)
    updates.build_tables(spark, full, feeds)
    for name in updates.TABLE_KEYS:
        now = updates.model_table(store, name).read() if name in updates.MODEL_FEEDS else store.read(name)
        assert _same(now, full.read(name)), name


def test_folding_does_not_move_stored_rows(spark, tmp_path, monkeypatch):
    def orders(first, last, time):
        # Made-up orders, one per number.
        return spark.range(first, last).select(
            F.concat(F.lit("O"), "id").alias("order_id"), F.lit("C1").alias("customer_id"), F.lit("P1").alias("product_id"),
            F.lit(1).cast("long").alias("quantity"), F.lit(2.0).alias("unit_price"), F.lit(2.0).alias("total_price"),
            F.lit("2024-01-01").alias("order_date"), F.lit("completed").alias("status"),
            F.lit(time).cast("timestamp").alias("ingested_at"))

    store = TableStore(spark, str(tmp_path / "wh"))
    early, late = orders(0, 50_000, "2024-01-02 06:00:00"), orders(49_990, 100_000, "2024-01-03 06:00:00")
    incremental.merge_order_loads(spark, store, early)
    plans, write = [], incremental.MergedTable.replace

    def replace(table, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        write(table, rows)

    monkeypatch.setattr(incremental.MergedTable, "replace", replace)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Room for the few orders that both loads have, not for all orders of a load.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        merged = incremental.merge_order_loads(spark, store, late)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert _same(merged, models.build_fact_orders(early.unionByName(late)))
    # One shuffle: the new rows and the few stored ones that they replace.
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning(order_id") == 1
