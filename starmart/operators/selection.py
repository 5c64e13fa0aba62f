"""Exact percentiles within groups, without sorting a group.

A sort puts all of a group's values into one task, and one category may hold most
orders. Here each wanted rank narrows a range of values instead: every pass counts
the rows in ``SLOTS`` equal parts of the range, on the map side first, and goes on
with the actual lowest and highest value of the part that holds the rank. Only these
counts are shuffled. The search of a rank ends when its part holds a single value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.ranking import materialize

# Parts that a range of values is cut into by each pass.
SLOTS = 256
# Ranges are sent to every task up to this many; more are joined by shuffle.
MOST_SENT = 100_000
_LARGEST = 1.7976931348623157e308


def nearest_rank(rows: DataFrame, group: str, value: str, weight: str,
                 fractions: Mapping[str, float]) -> DataFrame:
    """Per group: ``total`` weight and, for each named fraction p, the nearest-rank percentile.

    That is the value at position ``ceil(p * total)`` in ascending order, each row
    standing for ``weight`` (a positive whole number) equal values. Rows whose value is
    null or not finite do not count; a group with no other rows is left out. A null
    group is a group.
    """
    number = F.col(value).cast("double")
    rows = materialize(rows.select(F.col(group).alias("grp"), number.alias("v"), F.col(weight).alias("n"))
                       .where((F.abs(number) < float("inf")) & (F.col("n") > 0)))
    # A fraction as a decimal keeps ceil(p * total) exact.
    places = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(str(p)).cast("decimal(10,6)").alias("p"))
                       for name, p in fractions.items()])
    ranges = (rows.groupBy("grp").agg(F.sum("n").alias("total"), F.min("v").alias("low"), F.max("v").alias("high"))
              .withColumn("place", F.explode(places))
              .select("grp", "total", "place.name", F.ceil(F.col("total") * F.col("place.p")).alias("rank"),
                      "low", "high"))
    found = None
    while True:
        ranges = materialize(ranges)
        done = ranges.where("low = high").select("grp", "total", "name", F.col("low").alias("v"))
        found = done if found is None else found.unionByName(done)
        ranges = ranges.where("low < high")
        left = ranges.count()
        if not left:
            break
        ranges = _narrow(rows, F.broadcast(ranges) if left <= MOST_SENT else ranges)
    picks = [F.max(F.when(F.col("name") == name, F.col("v"))).alias(name) for name in fractions]
    return found.groupBy(F.col("grp").alias(group)).agg(F.max("total").alias("total"), *picks)


def _narrow(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each range cut down to the part that holds its rank, which then counts from there."""
    wanted = ranges.withColumnRenamed("grp", "_grp")
    # The lowest value falls into the first slot and the highest into the last, so a range always shrinks.
    width = F.least(F.col("high") - F.col("low"), F.lit(_LARGEST))
    slot = F.least(F.floor((F.col("v") - F.col("low")) / width * (SLOTS - 1)), F.lit(SLOTS - 1))
    counts = (rows.join(wanted, F.col("grp").eqNullSafe(F.col("_grp")) & F.col("v").between(F.col("low"), F.col("high")))
              .groupBy("grp", "total", "name", "rank", slot.alias("slot"))
              .agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")))
    by_slot = Window.partitionBy("grp", "name").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("upto") - F.col("n")
    return (counts.withColumn("upto", F.sum("n").over(by_slot))
            .where((before < F.col("rank")) & (F.col("rank") <= F.col("upto")))
            .select("grp", "total", "name", (F.col("rank") - before).alias("rank"), "low", "high"))
