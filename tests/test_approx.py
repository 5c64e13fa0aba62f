"""Approximate jobs against exact answers and their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import approx, marts
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def _dated(spark, path):
    return marts.qualifying_orders(jobs.fact(spark, path)).where(F.col("order_date").isNotNull())


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    path = sf_dir(folder)
    exact = {r.order_date: (r.n, r.c) for r in _dated(spark, path).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c")).collect()}
    got = {r.order_date: (r.total_orders, r.approx_customers)
           for r in jobs.approx_distinct_customers_daily(spark, path).collect()}
    assert got.keys() == exact.keys()
    for day, (n, est) in got.items():
        assert n == exact[day][0]
        assert abs(est - exact[day][1]) <= 0.05 * exact[day][1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_bounds(spark, folder):
    path = sf_dir(folder)
    rows = (_dated(spark, path).join(jobs.dim_products(spark, path).select("product_id", "category"),
                                     "product_id")
            .select("category", F.trunc("order_date", "month").alias("month"), "total_price"))
    groups = {}
    for r in rows.collect():
        groups.setdefault((r.category, r.month), []).append(r.total_price)
    got = jobs.approx_order_value_quantiles(spark, path).collect()
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.category, r.month)]
        n = len(values)
        assert r.total_orders == n
        for p, q in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            at_or_below = sum(v <= q for v in values)
            assert (p - 0.01) * n <= at_or_below <= (p + 0.01) * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    path = sf_dir(folder)
    counts = (_dated(spark, path).groupBy(F.trunc("order_date", "month").alias("month"),
                                          "product_id").count())
    totals = {r.month: r.t for r in counts.groupBy("month").agg(F.sum("count").alias("t")).collect()}
    exact = {(r.month, r.product_id): r["count"] for r in counts.collect()}
    got = {(r.month, r.product_id): r.est_orders
           for r in jobs.approx_heavy_hitter_products(spark, path).collect()}
    for (month, product), n in exact.items():
        if n > 0.01 * totals[month]:
            assert (month, product) in got
        if n <= 0.009 * totals[month]:
            assert (month, product) not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * totals[key[0]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, folder):
    path = sf_dir(folder)
    fact = jobs.fact(spark, path)
    sizes = {r.status: r["count"] for r in fact.groupBy("status").count().collect()}
    sample = jobs.sample_orders_by_status(spark, path)
    rows = sample.collect()
    got = {}
    for r in rows:
        got[r.status] = got.get(r.status, 0) + 1
    assert got.keys() == sizes.keys()
    for status, n in sizes.items():
        assert abs(got[status] - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert sample.exceptAll(fact).count() == 0
    again = approx.sample_orders_by_status(fact)
    assert sorted(r.order_id for r in again.collect()) == sorted(r.order_id for r in rows)
