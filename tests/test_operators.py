"""Operators against brute-force or built-in equivalents on small made-up frames."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions import cents, cents_to_money, div_round_half_away, percent_change
from starmart.operators.dedup import latest_per_key
from starmart.operators.ranking import cumulative_sum, ntile, rank_desc, row_number


def _values(n, seed=7):
    rnd = random.Random(seed)
    # Few distinct values so that ties are common; some nulls.
    return [(f"k{i:04d}", None if rnd.random() < 0.05 else rnd.randint(-20, 20)) for i in range(n)]


@pytest.mark.parametrize("n", [1, 5, 37, 400])
def test_distributed_rank_ntile_row_number_match_builtins(spark, n):
    df = spark.createDataFrame(_values(n), "k string, v long").repartition(5)
    order = [F.col("v").desc_nulls_first(), F.col("k").asc()]
    w = Window.orderBy(*order)
    want = {r.k: (r.rn, r.rk, r.t4, r.t5) for r in df.select(
        "k", F.row_number().over(w).alias("rn"),
        F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("rk"),
        F.ntile(4).over(w).alias("t4"), F.ntile(5).over(w).alias("t5")).collect()}
    got = row_number(df, order, "rn", num_partitions=4)
    got = rank_desc(got, "v", "rk", num_partitions=3)
    got = ntile(got, 4, order, "t4", num_partitions=4)
    got = ntile(got, 5, order, "t5", num_partitions=7)
    assert {r.k: (r.rn, r.rk, r.t4, r.t5) for r in got.collect()} == want


def test_distributed_cumulative_sum_matches_window(spark):
    df = spark.createDataFrame(_values(300, seed=3), "k string, v long").repartition(6)
    order = [F.col("v").desc_nulls_first(), F.col("k").asc()]
    w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    want = {r.k: r.c for r in df.select(
        "k", F.sum(F.coalesce("v", F.lit(0))).over(w).alias("c")).collect()}
    got = cumulative_sum(df, "v", order, "c", num_partitions=5, with_total="t")
    rows = got.collect()
    assert {r.k: r.c for r in rows} == want
    assert {r.t for r in rows} == {sum(v or 0 for _, v in _values(300, seed=3))}


def test_every_row_of_a_large_frame_gets_its_own_number(spark):
    # Large enough that range partitioning only sees a sample of the rows.
    rows = 400_000
    df = spark.range(rows).select("id", F.xxhash64("id").alias("v"), F.repeat(F.lit("x"), 20).alias("pad"))
    got = row_number(df, [F.col("v").asc()], "rn", num_partitions=16, with_total="n")
    assert got.agg(F.countDistinct("rn"), F.min("rn"), F.max("rn"), F.max("n")).first() == (rows,) + (1, rows, rows)
    before = Window.orderBy("rn")
    assert got.withColumn("last", F.lag("v").over(before)).where("last >= v").count() == 0


def test_latest_per_key_tie_rule(spark):
    t1, t2 = "2024-01-01 06:00:00", "2024-01-02 06:00:00"
    rows = [("a", "x", 2, t1), ("a", "y", 1, t2), ("a", "z", 0, t2),
            ("b", None, 5, t2), ("b", "q", 5, t2), ("c", "w", None, t1)]
    df = spark.createDataFrame(rows, "id string, s string, n long, ts string") \
        .withColumn("ingested_at", F.col("ts").cast("timestamp")).drop("ts")
    got = {r.id: (r.s, r.n) for r in latest_per_key(df, "id").collect()}
    # Newest load wins; ties go to the smallest remaining values, nulls last.
    assert got == {"a": ("y", 1), "b": ("q", 5), "c": ("w", None)}


def test_money_rounding_is_half_away_from_zero(spark):
    rows = [(2005, 200), (-2005, 200), (1, 2), (-1, 2), (7, 3), (5, 0), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r.q for r in df.select(div_round_half_away(F.col("n"), F.col("d")).alias("q"))
           .collect()]
    assert got == [10, -10, 1, -1, 2, None, None]
    prices = spark.createDataFrame([(10.01,), (10.04,), (0.1 + 0.2,)], "p double")
    assert [r.c for r in prices.select(cents("p").alias("c")).collect()] == [1001, 1004, 30]
    one = spark.createDataFrame([(5000, 0), (2005, 6000), (0, 2005)], "g long, p long")
    pct = [r.x for r in one.select(percent_change(F.col("g"), F.col("p")).alias("x")).collect()]
    assert pct == [None, Decimal("-66.58"), Decimal("-100.00")]
    assert one.select(cents_to_money(F.lit(-5)).alias("m")).first().m == Decimal("-0.05")


def test_a_long_chain_is_one_component(spark):
    from starmart.operators.components import connected_components
    edges = [(i, i + 1) for i in range(1, 201)] + [(500, 501), (7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(
        spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 202), 1), 500: 500, 501: 500}
