"""Record linking and models: brute-force components, fixed points, holdout checks."""

import re

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import graphs, learning, marts
from tests.conftest import sf_dir

FOLDERS = ["sf0.01", "odd"]


def _union_find_clusters(rows):
    parent = {r.customer_id: r.customer_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for r in rows:
        keys = []
        if r.email is not None:
            keys.append(("email", r.email))
        if r.phone is not None:
            digits = re.sub(r"[^0-9]", "", r.phone)
            if len(digits) == 11 and digits.startswith("1"):
                digits = digits[1:]
            if digits:
                keys.append(("phone", digits))
        for key in keys:
            if key in first:
                a, b = find(r.customer_id), find(first[key])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[key] = r.customer_id
    members = {}
    for c in parent:
        members.setdefault(find(c), []).append(c)
    return {c: (min(m), len(m)) for m in members.values() for c in m}


@pytest.mark.parametrize("folder", FOLDERS)
def test_identity_clusters_match_union_find(spark, folder):
    path = sf_dir(folder)
    want = _union_find_clusters(jobs.dim_customers(spark, path).collect())
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in jobs.customer_identity_clusters(spark, path).collect()}
    assert got == want


def test_components_follow_chains(spark):
    # Made-up records: a chain a-b (email), b-c (phone), c-d (email); e alone.
    rows = [("a", "x@e.com", None), ("b", "x@e.com", "555-0101"), ("c", "y@e.com", "5550101"),
            ("d", "y@e.com", None), ("e", None, "")]
    dim = spark.createDataFrame(rows, "customer_id string, email string, phone string")
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in graphs.identity_clusters(dim).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4), "e": ("e", 1)}


def test_fuzzy_matching_keys(spark):
    # Made-up records of one person written three ways, and a different person.
    rows = [("r1", "José Vantress", "JOSE@EXAMPLE.COM ", "12 North Main Street", "01234"),
            ("r2", "jose  vantress", None, "12 N Main St", "1234"),
            ("r3", "Vantress, José", "jose@example.com", None, None),
            ("r4", "Josie Vantress", None, "99 Oak Road", "98765")]
    records = spark.createDataFrame(
        rows, "record_id string, name string, email string, address_street string, "
              "address_zip string")
    got = {r.record_id: r.match_id for r in graphs.fuzzy_customer_matches(records).collect()}
    assert got["r1"] == got["r2"] == got["r3"] == "r1"
    assert got["r4"] == "r4"


@pytest.mark.parametrize("folder", FOLDERS)
def test_kmeans_is_a_fixed_point(spark, folder):
    path = sf_dir(folder)
    rfm = jobs.customer_rfm_scores(spark, path)
    z, cols = learning._standardised(rfm)
    got = jobs.customer_kmeans_segments(spark, path)
    joined = z.join(got, "customer_id")
    centers = {r.cluster: [r[c] for c in cols] for r in
               joined.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
    assert sorted(centers) == [0, 1, 2, 3]
    for r in joined.collect():
        d = [sum((r[c] - centers[j][i]) ** 2 for i, c in enumerate(cols)) ** 0.5
             for j in range(4)]
        assert d[r.cluster] <= min(d) + 1e-6
        assert abs(d[r.cluster] - r.distance) <= 1e-6


def test_kmeans_needs_few_passes(spark):
    # Made-up customers without any clusters: centroids take many steps until they settle.
    rfm = spark.range(20000).select(
        F.col("id").cast("string").alias("customer_id"), *[F.floor(F.rand(seed) * 1000).alias(c)
                                                           for seed, c in enumerate(learning.KMEANS_FEATURES)])
    spark.sparkContext.setJobGroup("kmeans", "segments")
    got = learning.kmeans_segments(rfm, starts=1)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("kmeans")) < 60
    assert got.select("cluster").distinct().count() == 4


def test_return_risk_builds_the_fact_once(spark):
    built = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(order_id):
        built.add(1)
        return order_id

    # Made-up orders, every fifth of them returned.
    n = F.col("id")
    fact = spark.range(200).select(
        counted.asNondeterministic()(n.cast("string")).alias("order_id"), (n % 7).cast("string").alias("product_id"),
        (n % 11).cast("string").alias("customer_id"), F.lit(1).cast("long").alias("quantity"), F.lit(2.0).alias("unit_price"),
        F.lit(2.0).alias("total_price"), F.lit(True).alias("price_is_valid"),
        F.when(n % 5 == 0, "returned").otherwise("completed").alias("status"),
        F.date_add(F.lit("2024-04-01").cast("date"), n.cast("int")).alias("order_date"))
    products = spark.createDataFrame([("1", "Toys", 2.0)], "product_id string, category string, unit_price double")
    assert learning.order_return_risk(fact, products).count() == 109
    assert built.value == 200


@pytest.mark.parametrize("folder", FOLDERS)
def test_predictions_cover_population_in_range(spark, folder):
    path = sf_dir(folder)
    fact = jobs.fact(spark, path)
    returns = jobs.predict_order_return(spark, path)
    delivered = fact.where(F.col("status").isin("completed", "returned")
                           & (F.col("order_date") >= "2024-07-01"))
    assert returns.count() == delivered.count()
    assert returns.where((F.col("return_probability") < 0)
                         | (F.col("return_probability") > 1)).count() == 0
    churn = jobs.predict_customer_churn(spark, path)
    q = marts.qualifying_orders(fact).where(F.col("customer_id").isNotNull()
                                            & (F.col("order_date") < "2024-07-01"))
    assert churn.count() == q.select("customer_id").distinct().count()
    assert churn.where((F.col("churn_probability") < 0)
                       | (F.col("churn_probability") > 1)).count() == 0


def test_forecast_beats_zero_on_holdout(spark):
    path = sf_dir("sf0.01")
    fact = jobs.fact(spark, path)
    import datetime as dt
    start = dt.date(2024, 12, 1)
    fc = learning.demand_forecast(fact, days=28, as_of=start)
    actual = (marts.qualifying_orders(fact)
              .where(F.col("order_date").between(F.lit(start), F.lit(start + dt.timedelta(27))))
              .groupBy("product_id", F.col("order_date").alias("forecast_date"))
              .agg(F.sum("quantity").alias("units")))
    both = fc.join(actual, ["product_id", "forecast_date"], "left").fillna(0, ["units"])
    # The forecast estimates expected units, so it is measured by squared error,
    # daily and over each product's four-week total, against forecasting zero.
    err = both.agg(F.avg((F.col("forecast_units") - F.col("units")) ** 2).alias("model"),
                   F.avg(F.col("units") ** 2).alias("zero")).first()
    assert err.model < err.zero
    totals = both.groupBy("product_id").agg(F.sum("forecast_units").alias("f"),
                                            F.sum("units").alias("u"))
    tot = totals.agg(F.avg((F.col("f") - F.col("u")) ** 2).alias("model"),
                     F.avg(F.col("u") ** 2).alias("zero")).first()
    assert tot.model < tot.zero
    assert fc.select("forecast_date").distinct().count() == 28
