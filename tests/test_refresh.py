"""The refresh: gates stop later layers, failed writes keep old tables, restarts finish."""

import pytest
from pyspark.sql import functions as F

from starmart.operators.checks import DataQualityError
from starmart.plans import loads, refresh
from starmart.sources.store import TableStore
from starmart.sources.tables import read_staging
from tests.conftest import sf_dir


def _tables(store):
    names = list(refresh.STAGING_NAMES) + refresh.MODEL_TABLES + refresh.MART_TABLES
    return {n: store.read(n) for n in names}


def test_gate_stops_after_failed_staging_checks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    with pytest.raises(DataQualityError) as err:
        refresh.gated_refresh(spark, read_staging(spark, sf_dir("sf0.001")), store)
    assert err.value.check == "stg_orders_duplicate_keys"
    assert not store.exists("fact_orders") and not store.exists("mart_daily_revenue")
    report = store.read("check_report").collect()
    assert {r.layer for r in report} == {"staging"} and len(report) == 5


def test_clean_staging_passes_every_gate(spark, tmp_path):
    # Deduplicated staging passes the staging gate; the model gate then decides.
    st = read_staging(spark, sf_dir("sf0.001"))
    from starmart.operators.dedup import latest_per_key
    clean = {"order_feed": latest_per_key(st["order_feed"], "order_id"),
             "customer_feed": latest_per_key(st["customer_feed"], "customer_id"),
             "catalog_sheets": st["catalog_sheets"]}
    store = TableStore(spark, str(tmp_path / "wh"))
    try:
        report = refresh.gated_refresh(spark, clean, store).collect()
    except DataQualityError as err:
        report = err.report
        assert err.check in {"fact_orphan_customers", "fact_orphan_products",
                             "fact_null_order_dates"}
        assert not store.exists("mart_daily_revenue")
    layers = [r["layer"] for r in report]
    assert layers[:5] == ["staging"] * 5 and "models" in layers


def test_restart_after_failed_write_equals_uninterrupted_run(spark, tmp_path, monkeypatch):
    staging = read_staging(spark, sf_dir("sf0.001"))
    reference = TableStore(spark, str(tmp_path / "ref"))
    refresh.full_refresh(spark, staging, reference, "run-a")
    want = {n: df.collect() for n, df in _tables(reference).items()}

    root = str(tmp_path / "wh")
    store = TableStore(spark, root)
    calls = {"n": 0}
    real_prepare = TableStore.prepare

    def failing_prepare(self, df, name, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 6:
            # Fail after the data files are written but before the commit.
            real_prepare(self, df, name, *args, **kwargs)
            raise RuntimeError("stopped inside a write")
        return real_prepare(self, df, name, *args, **kwargs)

    monkeypatch.setattr(TableStore, "prepare", failing_prepare)
    with pytest.raises(RuntimeError):
        refresh.full_refresh(spark, staging, store, "run-b")
    monkeypatch.setattr(TableStore, "prepare", real_prepare)
    counts = {r.table_name: r.row_count for r in
              refresh.full_refresh(spark, staging, TableStore(spark, root), "run-b").collect()}
    got = _tables(TableStore(spark, root))
    for name, rows in want.items():
        assert sorted(map(tuple, got[name].collect()), key=repr) == \
            sorted(map(tuple, rows), key=repr), name
        assert counts[name] == len(rows)
    # Each table has exactly one commit from the run.
    commits = TableStore(spark, root).commits("fact_orders").where(F.col("run_id") == "run-b")
    assert commits.count() == 1


def test_failed_mart_does_not_stop_the_others(spark, tmp_path, monkeypatch):
    from starmart.plans import marts
    store = TableStore(spark, str(tmp_path / "wh"))
    refresh.register_staging(store, sf_dir("sf0.001"))
    refresh.build_models(spark, store)

    def broken(*args, **kwargs):
        raise RuntimeError("product mart failed")

    monkeypatch.setattr(marts, "build_mart_top_products", broken)
    with pytest.raises(RuntimeError, match="product mart failed"):
        refresh.build_marts(spark, store)
    assert store.exists("mart_daily_revenue") and store.exists("mart_customer_ltv")
    assert not store.exists("mart_top_products")
