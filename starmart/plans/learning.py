"""Models over the warehouse: customer segments, return and churn risk, demand forecast.

Features are built with DataFrame aggregations; training uses Spark MLlib,
whose estimators run distributed (k-means||, L-BFGS logistic regression),
so no table is collected to the driver. Only model parameters (a few
centroids, a coefficient vector) and scalar statistics travel to the driver.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import cents
from starmart.operators.ranking import materialize
from starmart.plans.marts import qualifying_orders
from starmart.session import stored

# --- k-means segments -------------------------------------------------------------------

SEGMENTS = 4
KMEANS_STARTS = 10
KMEANS_FEATURES = ("monetary", "frequency", "recency_days")
# Centroids that move by less have settled: sums over many customers are rounded about so much,
# and one customer that changes its cluster moves them further.
STILL = 1e-9
# Decimal places that the features of the customers in one cell share.
CELL_DIGITS = 1
# Customers close to a border between clusters that are looked at singly, about.
NEAR_BORDER = 100_000


def _standardised(rfm: DataFrame) -> tuple[DataFrame, list[str]]:
    logs = materialize(rfm.select("customer_id", *[F.log1p(F.col(c).cast("double")).alias(c)
                                                   for c in KMEANS_FEATURES]).dropna())
    stats = logs.agg(*[F.avg(c).alias(f"m_{c}") for c in KMEANS_FEATURES],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in KMEANS_FEATURES]).first()
    cols = [f"z_{c}" for c in KMEANS_FEATURES]
    z = logs.select("customer_id", *[
        ((F.col(c) - stats[f"m_{c}"]) / (stats[f"s_{c}"] or 1.0)).alias(f"z_{c}")
        for c in KMEANS_FEATURES])
    return z, cols


def _assign(z: DataFrame, cols: list[str], centers: list[list[float]], margin: bool = False) -> DataFrame:
    """Nearest centroid (ties to the lower number) and the distance to it.

    With ``margin``, also half of what the second nearest centroid is further away.
    """
    dists = [F.sqrt(sum((F.col(c) - float(center[i])) ** 2 for i, c in enumerate(cols)))
             for center in centers]
    nearest = F.least(*dists)
    cluster = F.when(dists[0] == nearest, 0)
    for j in range(1, len(dists)):
        cluster = cluster.when(dists[j] == nearest, j)
    placed = z.withColumn("cluster", cluster.cast("int")).withColumn("distance", nearest)
    if margin:
        second = F.coalesce(F.get(F.array_sort(F.array(*dists)), F.lit(1)), F.lit(math.inf))
        placed = placed.withColumn("margin", (second - nearest) / 2)
    return placed


def _steps(points: np.ndarray, weights: np.ndarray, centers: np.ndarray, sums: np.ndarray | None = None,
           reach: float = math.inf) -> tuple[np.ndarray, float, bool]:
    """K-means steps over weighted ``points`` until no centroid moves or one has moved further than ``reach``.

    ``sums`` holds, per centroid, the number and the sum of further points, which stay with it
    within that reach. Returns the centroids, the weighted sum of squared distances of ``points``
    to them, and whether they have settled. A centroid without points stays.
    """
    sums = np.zeros((len(centers), 1 + centers.shape[1])) if sums is None else sums
    first = centers
    # Each step lowers the total distance and there are finitely many groupings, so this ends.
    while True:
        distances = np.sqrt(sum((points[:, i, None] - centers[:, i]) ** 2 for i in range(centers.shape[1])))
        cluster = distances.argmin(axis=1)
        totals = sums + np.column_stack([np.bincount(cluster, w, len(centers)) for w in (weights, *(points.T * weights))])
        means = np.where(totals[:, :1] > 0, totals[:, 1:] / np.maximum(totals[:, :1], 1), centers)
        settled = np.abs(means - centers).max() < STILL
        if settled or np.sqrt(((means - first) ** 2).sum(axis=1)).max() >= reach:
            return means, float((distances.min(axis=1) ** 2 * weights).sum()), settled
        centers = means


def _first_centroids(z: DataFrame, cols: list[str], k: int, starts: int) -> np.ndarray:
    """The best of ``starts`` k-means runs over the customers summed up in small cells.

    There are as many cells as the features' ranges have room for, however many customers.
    """
    cells = (z.groupBy(*[F.round(c, CELL_DIGITS) for c in cols])
             .agg(F.count(F.lit(1)).cast("double").alias("n"), *[F.avg(c).alias(c) for c in cols]).select("n", *cols))
    cells = materialize(cells.coalesce(1))
    if cells.count() < k:
        cells = materialize(z.select(F.lit(1.0).alias("n"), *cols))
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(cells).cache()
    table = cells.toPandas().to_numpy()
    runs = [_steps(table[:, 1:], table[:, 0], np.array(
        KMeans(k=k, seed=seed, maxIter=0, weightCol="n").fit(data).clusterCenters())) for seed in range(starts)]
    data.unpersist()
    return min(runs, key=lambda run: run[1])[0]


def _settle(z: DataFrame, cols: list[str], centers: np.ndarray) -> np.ndarray:
    """Move the centroids until each is the mean of the customers nearest to it.

    A customer changes its cluster only once a centroid has moved by half the difference between
    its two smallest distances. So one pass over all customers serves many steps: those who are
    close to a border, ``NEAR_BORDER`` at most, are looked at singly and the others by their sums.
    """
    customers = z.count()
    settled = False
    while not settled:
        placed = _assign(z, cols, centers.tolist(), margin=True)
        reach = placed.agg(F.percentile_approx("margin", min(1.0, NEAR_BORDER / max(customers, 1)))).first()[0] or 0.0
        sums = np.zeros((len(centers), 1 + len(cols)))
        for row in (placed.where(F.col("margin") > reach).groupBy("cluster")
                    .agg(F.count(F.lit(1)), *[F.sum(c) for c in cols]).collect()):
            sums[row[0]] = row[1:]
        near = (placed.where(F.col("margin") <= reach).groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("n"))
                .toPandas().to_numpy(dtype=float))
        everyone = not sums.any()
        centers, _, settled = _steps(near[:, :-1], near[:, -1], centers, sums, math.inf if everyone else reach)
    return centers


def kmeans_segments(rfm: DataFrame, k: int = SEGMENTS, starts: int = KMEANS_STARTS) -> DataFrame:
    """Behavioural segments: k-means on standardised log spend, frequency and recency.

    MLlib draws ``starts`` sets of first centroids (k-means||). The best set then takes steps over
    all customers until none of its centroids moves any more: every customer sits at its nearest
    centroid and every centroid is the mean of its customers. Returns ``customer_id``, ``cluster``
    and ``distance``.
    """
    z, cols = _standardised(rfm)
    centers = _settle(z, cols, _first_centroids(z, cols, k, starts))
    return _assign(z, cols, centers.tolist()).select("customer_id", "cluster", "distance")


# --- return risk ------------------------------------------------------------------------

PREDICTION_CUTOFF = dt.date(2024, 7, 1)
# Prior weight (in orders) that pulls sparse return rates toward the overall rate.
RATE_PRIOR = 20.0
RETURNED = "returned"
# Category of products that the catalogue lacks.
NO_CATEGORY = "(none)"


def _label_counts(history: DataFrame, key: str, name: str) -> DataFrame:
    """Per key: returned orders (``<name>_s``) and delivered orders (``<name>_n``)."""
    return (history.groupBy(key).agg(F.sum("label").alias(f"{name}_s"),
                                     F.count(F.lit(1)).alias(f"{name}_n")))


def _rate(s: Column, n: Column, prior_rate: float, weight: float = RATE_PRIOR) -> Column:
    return (F.coalesce(s, F.lit(0.0)) + weight * prior_rate) / (F.coalesce(n, F.lit(0.0)) + weight)


def order_return_risk(fact: DataFrame, dim_products: DataFrame,
                      cutoff: dt.date = PREDICTION_CUTOFF) -> DataFrame:
    """Probability that each delivered order dated on or after ``cutoff`` is returned.

    Trained on delivered orders before ``cutoff``. Features: the order's
    own quantity and prices, whether its total checks, its product's,
    category's and customer's return rates before ``cutoff`` (smoothed
    toward the overall rate; leave-one-out on training rows so an order
    never sees its own label), and its price against the list price.
    """
    delivered = stored(
        fact.where(F.col("status").isin("completed", RETURNED) & F.col("order_date").isNotNull())
        .select("order_id", "product_id", "customer_id", "quantity", "unit_price", "total_price", "price_is_valid",
                (F.col("status") == RETURNED).cast("double").alias("label"),
                (F.col("order_date") < F.lit(cutoff)).alias("is_train")), "delivered-orders")
    history = delivered.where("is_train")
    prior = history.agg(F.avg("label")).first()[0] or 0.0
    # Categories are counted from the products' counts, so that orders are joined only twice.
    products = dim_products.select("product_id", "category", F.col("unit_price").alias("list_price"))
    products = materialize(products.join(_label_counts(history, "product_id", "p"), "product_id", "full")
                           .withColumn("category", F.coalesce("category", F.lit(NO_CATEGORY))))
    categories = materialize(products.groupBy("category").agg(F.sum("p_s").alias("g_s"), F.sum("p_n").alias("g_n")))
    uncatalogued = categories.where(F.col("category") == NO_CATEGORY).first()
    customers = materialize(_label_counts(history, "customer_id", "c"))
    rows = (delivered.join(materialize(products.join(categories, "category")), "product_id", "left")
            .join(customers, "customer_id", "left"))
    for name in ("g_s", "g_n"):
        other = F.lit(uncatalogued[name] if uncatalogued else None)
        rows = rows.withColumn(name, F.when(F.col("category").isNull(), other).otherwise(F.col(name)))
    own = F.when(F.col("is_train"), F.col("label")).otherwise(F.lit(0.0))
    one = F.when(F.col("is_train"), F.lit(1.0)).otherwise(F.lit(0.0))
    feats = rows.select(
        "order_id", "label", "is_train",
        F.log1p(F.greatest(F.col("quantity").cast("double"), F.lit(0.0))).alias("f_qty"),
        F.log1p(F.greatest(F.col("unit_price"), F.lit(0.0))).alias("f_price"),
        F.log1p(F.abs(F.col("total_price"))).alias("f_total"),
        F.coalesce(F.col("price_is_valid").cast("double"), F.lit(0.5)).alias("f_valid"),
        _rate(F.col("p_s") - own, F.col("p_n") - one, prior).alias("f_product"),
        _rate(F.col("c_s") - own, F.col("c_n") - one, prior).alias("f_customer"),
        _rate(F.col("g_s") - own, F.col("g_n") - one, prior).alias("f_category"),
        F.coalesce(F.col("unit_price") / F.when(F.col("list_price") > 0, F.col("list_price")),
                   F.lit(1.0)).alias("f_vs_list"))
    feats = feats.fillna(0.0)
    names = [c for c in feats.columns if c.startswith("f_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=1e-3)])
    model = pipeline.fit(feats.where("is_train"))
    scored = model.transform(feats.where(~F.col("is_train")))
    return scored.select("order_id",
                         vector_to_array("probability")[1].alias("return_probability"))


# --- churn risk --------------------------------------------------------------------------

CHURN_WINDOW_MONTHS = 6


def _customer_features(q: DataFrame, as_of: Column) -> DataFrame:
    before = q.where(F.col("order_date") < as_of)
    days_before = F.datediff(as_of, F.col("order_date"))
    return before.groupBy("customer_id").agg(
        F.min(days_before).alias("recency"), F.max(days_before).alias("tenure"),
        F.count(F.lit(1)).alias("frequency"),
        F.count_distinct("order_date").alias("order_days"),
        F.sum(cents("total_price")).alias("spend"),
        F.count_if(days_before <= 90).alias("orders_90d"),
        F.count_if(days_before <= 180).alias("orders_180d"))


def _churn_vector(df: DataFrame) -> DataFrame:
    return df.select(
        "customer_id", *[c for c in ("label",) if c in df.columns],
        F.log1p(F.col("recency").cast("double")).alias("f_recency"),
        F.log1p(F.col("tenure").cast("double")).alias("f_tenure"),
        F.log1p(F.col("frequency").cast("double")).alias("f_frequency"),
        F.log1p(F.col("order_days").cast("double")).alias("f_days"),
        (F.signum(F.col("spend")) * F.log1p(F.abs(F.col("spend").cast("double"))))
        .alias("f_spend"),
        F.log1p(F.col("orders_90d").cast("double")).alias("f_90"),
        F.log1p(F.col("orders_180d").cast("double")).alias("f_180"),
        (F.col("order_days") / (F.col("tenure") + 1.0)).alias("f_rate"))


def churn_risk(fact: DataFrame, cutoff: dt.date = PREDICTION_CUTOFF,
               window_months: int = CHURN_WINDOW_MONTHS) -> DataFrame:
    """Probability that each customer who bought before ``cutoff`` buys nothing after it.

    Trained on the same question one window earlier: features before
    ``cutoff - window``, label = no qualifying order in the window up to
    ``cutoff``. Only data dated before ``cutoff`` is used.
    """
    q = (qualifying_orders(fact)
         .where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
         .where(F.col("order_date") < F.lit(cutoff)))
    train_cut = F.add_months(F.lit(cutoff), -window_months)
    later = (q.where(F.col("order_date") >= train_cut).select("customer_id").distinct()
             .withColumn("active", F.lit(1.0)))
    train = (_customer_features(q, train_cut).join(later, "customer_id", "left")
             .withColumn("label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)))
    train = _churn_vector(train).fillna(0.0)
    score = _churn_vector(_customer_features(q, F.lit(cutoff))).fillna(0.0)
    names = [c for c in train.columns if c.startswith("f_")]
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=names, outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=1e-3)])
    model = pipeline.fit(train)
    return model.transform(score).select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"))


# --- demand forecast -------------------------------------------------------------------------

FORECAST_DAYS = 28
HISTORY_WEEKS = 8


def demand_forecast(fact: DataFrame, days: int = FORECAST_DAYS,
                    history_weeks: int = HISTORY_WEEKS, as_of: dt.date | None = None
                    ) -> DataFrame:
    """Daily units per product for the ``days`` after the last qualifying order date.

    Each forecast day gets the product's mean units on the same weekday over
    the last ``history_weeks`` weeks (days without orders count as zero).
    Products with qualifying history but no recent sales get zero. With
    ``as_of``, history stops the day before it and the forecast starts there.
    """
    q = qualifying_orders(fact).where(F.col("order_date").isNotNull())
    if as_of is None:
        last = q.agg(F.max("order_date")).first()[0]
        start = last + dt.timedelta(days=1)
    else:
        start = as_of
        q = q.where(F.col("order_date") < F.lit(as_of))
    first = start - dt.timedelta(weeks=history_weeks)
    recent = (q.where(F.col("order_date") >= F.lit(first))
              .groupBy("product_id", F.dayofweek("order_date").alias("dow"))
              .agg((F.sum("quantity") / history_weeks).alias("mean_units")))
    end = start + dt.timedelta(days=days - 1)
    # Each product's forecast days, then its weekday means: the output size, nothing more.
    dates = (q.select("product_id").distinct()
             .select("product_id",
                     F.explode(F.sequence(F.lit(start), F.lit(end))).alias("forecast_date"))
             .withColumn("dow", F.dayofweek("forecast_date")))
    return (dates.join(recent, ["product_id", "dow"], "left")
            .select("product_id", "forecast_date",
                    F.coalesce("mean_units", F.lit(0.0)).cast("double").alias("forecast_units")))
