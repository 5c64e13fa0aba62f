"""Connected components of a graph whose edges are spread over the cluster.

Edges are rewired until every node points straight at the smallest node of
its component: in turn, each node hands the smallest node it knows to its
larger neighbours, then to its smaller ones. The number of passes grows with
the logarithm of the longest chain, no pass holds more edges than the one
before, and the loop ends only when a pass changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_dir


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
                           F.bit_xor(F.xxhash64("low", "high"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; component is its smallest reachable node.

    ``edges`` has two columns of one orderable type. Direction, repeats and
    loops do not matter; edges with a null end are ignored. A node without an
    edge to another node is not returned.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(f"`{name}`") for name in edges.columns[:2])
    pairs = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct().checkpoint())
    before = _fingerprint(pairs)
    while before[0]:
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            pairs.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        # Larger neighbours move to the smallest node known to their common neighbour.
        raised = (pairs.select(F.col("low").alias("node"), F.col("high").alias("other"))
                  .join(least, "node")
                  .select(F.col("other").alias("high"), F.least("least", "node").alias("low"))
                  .distinct())
        # Smaller neighbours move to the smallest of them.
        floor = raised.groupBy("high").agg(F.min("low").alias("least"))
        lowered = (raised.join(floor, "high").where(F.col("low") != F.col("least"))
                   .select(F.col("low").alias("high"), F.col("least").alias("low")))
        pairs = (lowered.unionByName(floor.select("high", F.col("least").alias("low")))
                 .distinct().checkpoint())
        after = _fingerprint(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select("low").distinct()
    return (pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(roots.select(F.col("low").alias("node"), F.col("low").alias("component"))))
