"""Properties: partitioning does not change results, revenue reconciles, rounding is exact."""

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions import cents_to_money, div_round_half_away, percent_change
from starmart.plans import graphs, marts, models, sales
from tests.conftest import canonical, sf_dir


def test_marts_do_not_depend_on_partitioning(spark):
    path = sf_dir("odd")
    feed = spark.read.parquet(f"{path}/order_feed.parquet")
    customers = spark.read.parquet(f"{path}/customer_feed.parquet")
    results = []
    for parts, seed in ((3, 1), (17, 2)):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        shuffled = feed.orderBy(F.rand(seed)).repartition(parts)
        fact = models.build_fact_orders(shuffled)
        dim = models.build_dim_customers(customers.repartition(parts))
        results.append((canonical(marts.build_mart_daily_revenue(fact).collect()),
                        canonical(marts.build_mart_customer_ltv(fact, dim).collect())))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_revenue_reconciles_across_marts(spark):
    for folder in ("sf0.01", "odd"):
        r = jobs.mart_revenue_reconciliation(spark, sf_dir(folder)).first()
        assert r.qualifying_revenue == r.daily_total + r.null_date_revenue
        assert r.qualifying_revenue == r.product_total + r.product_orphan_revenue
        assert r.qualifying_revenue == r.customer_total + r.customer_orphan_revenue
        daily = jobs.build_mart_daily_revenue(spark, sf_dir(folder)).agg(
            F.sum("gross_revenue")).first()[0]
        assert daily == r.daily_total


def test_reconciliation_reveals_a_wrong_mart_row(spark):
    path = sf_dir("sf0.001")
    fact = jobs.fact(spark, path).cache()
    products, customers = jobs.dim_products(spark, path), jobs.dim_customers(spark, path)
    daily = marts.build_mart_daily_revenue(fact)
    first = daily.agg(F.min("order_date")).first()[0]
    wrong = daily.withColumn("gross_revenue", F.when(
        F.col("order_date") == F.lit(first), F.col("gross_revenue") + 1)
        .otherwise(F.col("gross_revenue")).cast("decimal(18,2)"))
    r = sales.mart_revenue_reconciliation(
        fact, products, customers, wrong, marts.build_mart_top_products(fact, products),
        marts.build_mart_customer_ltv(fact, customers)).first()
    assert r.daily_total + r.null_date_revenue == r.qualifying_revenue + 1
    assert r.qualifying_revenue == r.customer_total + r.customer_orphan_revenue


def test_merged_customers_keep_every_account_and_purchase(spark):
    for folder in ("sf0.001", "odd"):
        path = sf_dir(folder)
        merged = jobs.merge_duplicate_customers(spark, path).agg(
            F.sum("account_count"), F.sum("total_orders"), F.sum("lifetime_value")).first()
        mart = jobs.customer_mart(spark, path).agg(
            F.sum("total_orders"), F.sum("lifetime_value")).first()
        assert tuple(merged) == (jobs.dim_customers(spark, path).count(), *mart)


def test_merged_customer_takes_each_value_from_the_newest_account_that_has_it(spark):
    # Made-up accounts of one person: the newest has no phone and no address at all.
    rows = [("C1", "Ann", "a@example.com", "1", "Old Rd", "01", "2020-01-01", "2024-01-01"),
            ("C2", None, "b@example.com", "2", None, "02", "2019-01-01", "2024-01-02"),
            ("C3", "Anna", None, None, None, None, None, "2024-01-03")]
    dim = spark.createDataFrame(
        rows, "customer_id string, full_name string, email string, phone string, "
              "address_street string, address_zip string, since string, at string").select(
        "customer_id", "full_name", "email", "phone", "address_street", "address_zip",
        F.col("since").cast("timestamp_ntz").alias("customer_since"),
        F.col("at").cast("timestamp").alias("ingested_at"))
    clusters = dim.select("customer_id", F.lit("C1").alias("cluster_id"))
    fact = jobs.fact(spark, sf_dir("sf0.001")).limit(0)
    r = graphs.merge_accounts(dim, clusters, fact).first()
    assert (r.full_name, r.email, r.phone) == ("Anna", "b@example.com", "2")
    assert (r.address_street, r.address_zip) == (None, "02")
    assert (r.customer_since.year, r.account_count, r.total_orders, r.lifetime_value) == (
        2019, 3, 0, 0)


def _half_up(n: int, d: int) -> int:
    return int((Decimal(n) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def test_integer_rounding_matches_decimal_arithmetic(spark):
    rnd = random.Random(11)
    pairs = [(rnd.randint(-10**15, 10**15), rnd.choice([1, 2, 3, 7, 200, 10**6, -9]))
             for _ in range(2000)]
    pairs += [(2 * k + 1, 2) for k in range(-50, 50)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", div_round_half_away(F.col("n"), F.col("d")).alias("q")).collect()
    for r in got:
        assert r.q == _half_up(r.n, r.d), (r.n, r.d, r.q)


def test_percent_change_matches_decimal_arithmetic(spark):
    rnd = random.Random(5)
    pairs = [(rnd.randint(-10**9, 10**9), rnd.randint(-10**9, 10**9) or 1) for _ in range(1000)]
    df = spark.createDataFrame(pairs, "g long, p long")
    for r in df.select("g", "p", percent_change(F.col("g"), F.col("p")).alias("x")).collect():
        want = (Decimal(r.g - r.p) * 100 / Decimal(r.p)).quantize(Decimal("0.01"),
                                                                   rounding=ROUND_HALF_UP)
        assert r.x == want, (r.g, r.p, r.x, want)
    assert df.select(cents_to_money(F.lit(123456789012345)).alias("m")).first().m == \
        Decimal("1234567890123.45")
