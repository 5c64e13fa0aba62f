"""Approximate aggregates and sampling for cheap scans over the full history.

The sketches are Spark's mergeable aggregates (HyperLogLog for distinct
counts, the Greenwald-Khanna summary behind ``percentile_approx``), so each
task builds a small partial sketch and only sketches are shuffled; a hot
group costs one sketch per task, never its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.marts import qualifying_orders

# Distinct-count sketches have two to this power registers: a standard error of 0.8%.
DISTINCT_SKETCH_SIZE = 14
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Share of a month's orders above which a product is a heavy hitter.
HEAVY_SHARE = 0.01
# Audit sample fraction per status stratum and its default seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def _dated(fact: DataFrame) -> DataFrame:
    return qualifying_orders(fact).where(F.col("order_date").isNotNull())


def approx_distinct_customers_daily(fact: DataFrame) -> DataFrame:
    """Per day: exact order count and an estimate of distinct buying customers."""
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_SIZE)
    return (_dated(fact).groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers")))


def approx_order_value_quantiles(fact: DataFrame, dim_products: DataFrame,
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per category and month: order count and approximate order value quantiles."""
    rows = (_dated(fact).select("product_id", F.trunc("order_date", "month").alias("month"),
                                "total_price")
            .join(dim_products.select("product_id", "category"), "product_id"))
    q = F.percentile_approx("total_price", list(QUANTILES), accuracy)
    agg = rows.groupBy("category", "month").agg(F.count(F.lit(1)).alias("total_orders"),
                                                q.alias("q"))
    return agg.select("category", "month", "total_orders",
                      *[F.col("q")[i].alias(f"q{int(round(p * 100))}")
                        for i, p in enumerate(QUANTILES)])


def approx_heavy_hitter_products(fact: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Per month, products with more than ``share`` of the month's qualifying orders.

    Counts per (month, product) are combined map-side in the one shuffle,
    so the pass is exact as well as cheap: the estimate is the true count.
    """
    per_product = (_dated(fact).groupBy(F.trunc("order_date", "month").alias("month"),
                                        "product_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    month_total = per_product.groupBy("month").agg(F.sum("n").alias("month_orders"))
    return (per_product.join(month_total, "month")
            .where(F.col("n") > F.col("month_orders") * share)
            .select("month", "product_id", F.col("n").cast("double").alias("est_orders")))


def sample_orders_by_status(fact: DataFrame, fraction: float = SAMPLE_FRACTION,
                            seed: int = SAMPLE_SEED) -> DataFrame:
    """About ``fraction`` of the fact's orders from every status (null a stratum of its own).

    An order is picked when a seeded hash of its id falls below ``fraction``
    (independent of every other value, and the same on every run with the
    same seed). A stratum whose draw picks nothing contributes its order
    with the smallest hash, found by a per-status aggregate, not a window.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(1_000_000_007)) / 1_000_000_007.0
    scored = fact.withColumn("_u", u)
    picked = scored.where(F.col("_u") < fraction)
    strata = scored.groupBy("status").agg(F.count_if(F.col("_u") < fraction).alias("_k"),
                                          F.min_by("order_id", "_u").alias("_first"))
    fallback = (strata.where(F.col("_k") == 0).select(F.col("_first").alias("order_id"))
                .join(scored, "order_id"))
    return picked.unionByName(fallback.select(*picked.columns)).drop("_u")
