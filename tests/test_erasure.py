"""Erased customers leave no trace in any stored file, and nothing else changes."""

import subprocess

from pyspark.sql import functions as F

from starmart.plans import erasure, history, incremental, marts, models
from starmart.sources.store import TableStore
from starmart.sources.tables import read_staging
from tests.conftest import sf_dir


def test_erased_values_are_in_no_stored_file(spark, tmp_path):
    feeds = read_staging(spark, sf_dir("sf0.001"))
    feed = feeds["customer_feed"]
    # Made up for the test: one customer with a name that is easy to find in the files.
    person = feed.where("name is not null and email is not null").limit(1).first().customer_id
    feed = feed.withColumn("name", F.when(F.col("customer_id") == person, "Zyxwv Erasable").otherwise(F.col("name")))
    store = TableStore(spark, str(tmp_path / "wh"))
    store.write(feed, "stg_customers")
    store.write(feed, "stg_customers")
    incremental.merge_customer_loads(spark, store, feed.where("ingested_at < '2024-06-01'"))
    incremental.merge_customer_loads(spark, store, feed)
    incremental.merge_customer_history(spark, store, feed)
    store.write(marts.build_mart_customer_ltv(models.build_fact_orders(feeds["order_feed"]), models.build_dim_customers(feed)),
                "mart_customer_ltv", key="customer_id")

    def found() -> int:
        spark.catalog.clearCache()
        return len(subprocess.run(["grep", "-rl", "Zyxwv", str(tmp_path / "wh")], capture_output=True, text=True).stdout.split())

    assert found() >= 3
    before = {name: store.read(name).where(F.col("customer_id") != person).collect() for name in erasure.PERSONAL_COLUMNS}
    ids = spark.createDataFrame([(person,), (person,), (None,), (person.upper() + " ",)], "customer_id string")
    report = [tuple(r) for r in erasure.erase_customers(store, ids).collect()]
    assert found() == 0
    for name, personal in erasure.PERSONAL_COLUMNS.items():
        rows = store.read(name)
        assert sorted(map(repr, rows.where(F.col("customer_id") != person).collect())) == sorted(map(repr, before[name]))
        gone = rows.where(F.col("customer_id") == person).collect()
        assert all(r[c] is None for r in gone for c in personal)
        assert (name, rows.count(), len(gone)) in report
    assert store.read("customer_history").count() == history.customer_scd2_history(feed).count()
    assert [tuple(r) for r in erasure.erase_customers(store, ids).collect()] == report
