"""Ranks, tiles and running sums over a whole table without a single-task sort.

A window with no ``PARTITION BY`` runs in one task, which does not scale to
a table of customers. The distributed form here range-partitions the rows
on the ordering (Spark samples the keys for balanced ranges), sorts within
each partition and numbers rows locally; each partition's row count gives
the offset of its first row, and only those counts (one row per partition)
are broadcast.

The numbered rows are checkpointed in the shared folder before they are
counted. Running the range partitioning a second time would sample other
bounds, and counts and row numbers would no longer belong together.

* ``row_number``: the ordering must be total (end it with a unique key).
* ``rank_desc``: ``1 +`` the rows with a greater value, i.e. the smallest row
  number of the value's tie group; ties are resolved by an aggregate and a
  join on the value, which adaptive execution splits if one value is hot.
* ``ntile``: the standard tile formula on the row number and the row count;
  buckets differ in size by at most one, larger buckets first.
* ``cumulative_sum``: a running sum in the same scheme.

Ranking within groups (``partition_by``) uses a partitioned window: each
group is ranked by its own task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# monotonically_increasing_id keeps the partition index above bit 33.
_PARTITION_SHIFT = 33
_ROW_MASK = (1 << _PARTITION_SHIFT) - 1


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, so that it is computed once."""
    return df.checkpoint(eager=True)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _offsets(counts: DataFrame, value: str) -> DataFrame:
    """Per partition: the sum of ``value`` over earlier partitions, and the grand total.

    ``counts`` has one row per partition, so this window and the broadcast
    that follows are bounded by the number of partitions.
    """
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding,
                                                    Window.unboundedFollowing)
    return counts.select("_pid", F.coalesce(F.sum(value).over(before), F.lit(0)).alias("_off"),
                         F.sum(value).over(everything).alias("_total"))


def row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number",
               num_partitions: int | None = None, with_total: str | None = None) -> DataFrame:
    """Add a 1-based row number in ``order`` across the whole frame.

    ``order`` must be a total order. With ``with_total``, also add the row
    count. The numbered rows are checkpointed before they are counted: a second
    run of the range partitioning could draw other bounds.
    """
    numbered = (df.repartitionByRange(_partitions(df, num_partitions), *order)
                  .sortWithinPartitions(*order)
                  .withColumn("_mid", F.monotonically_increasing_id())
                  .withColumn("_pid", F.shiftright("_mid", _PARTITION_SHIFT)).checkpoint())
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    out_df = numbered.join(F.broadcast(_offsets(counts, "_cnt")), "_pid").withColumn(
        out, F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_ROW_MASK)) + 1)
    if with_total:
        out_df = out_df.withColumn(with_total, F.col("_total"))
    return out_df.drop("_mid", "_pid", "_off", "_total")


def ntile(df: DataFrame, buckets: int, order: Sequence[Column], out: str,
          num_partitions: int | None = None) -> DataFrame:
    """Split rows in ``order`` into ``buckets`` consecutive near-equal buckets (1-based)."""
    numbered = row_number(df, order, "_rn", num_partitions, with_total="_n")
    rn, n = F.col("_rn"), F.col("_n")
    q = F.floor(n / buckets).cast("long")
    m = (n - q * buckets).cast("long")
    big = m * (q + 1)
    tile = F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1) \
            .otherwise(m + F.floor((rn - 1 - big) / q) + 1)
    return numbered.withColumn(out, tile.cast("int")).drop("_rn", "_n")


def rank_desc(df: DataFrame, value: str, out: str,
              partition_by: Sequence[str] | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """SQL ``RANK() OVER (ORDER BY value DESC NULLS FIRST)`` as a ``long``.

    Equal values share a rank and the next rank skips.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(F.col(value).desc_nulls_first())
        return df.withColumn(out, F.rank().over(w).cast("long"))
    ordered = [F.col(value).desc_nulls_first()] + [F.col(c).asc_nulls_last()
                                                   for c in df.columns if c != value]
    numbered = row_number(df, ordered, "_rn", num_partitions)
    firsts = numbered.groupBy(F.col(value).alias("_tie")).agg(F.min("_rn").alias(out))
    return (numbered.join(firsts, F.col(value).eqNullSafe(F.col("_tie")))
                    .drop("_rn", "_tie").withColumn(out, F.col(out).cast("long")))


def cumulative_sum(df: DataFrame, value: str, order: Sequence[Column], out: str,
                   num_partitions: int | None = None, with_total: str | None = None) -> DataFrame:
    """Running sum of an integer ``value`` (nulls count as 0) in ``order`` over the frame.

    ``order`` must be a total order. The running sum inside each range
    partition is a vectorised pandas cumsum over the sorted batches.
    """
    value_or_zero = F.coalesce(F.col(value), F.lit(0))
    ranged = (df.repartitionByRange(_partitions(df, num_partitions), *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id().cast("long")))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])

    def running(batches):
        carry = 0
        for pdf in batches:
            local = pdf[value].fillna(0).astype("int64").cumsum() + carry
            if len(local):
                carry = int(local.iloc[-1])
            yield pdf.assign(_local=local)

    local = ranged.mapInPandas(running, schema=schema).checkpoint()
    totals = local.groupBy("_pid").agg(F.sum(value_or_zero).alias("_sum"))
    res = local.join(F.broadcast(_offsets(totals, "_sum")), "_pid") \
               .withColumn(out, F.col("_off") + F.col("_local"))
    if with_total:
        res = res.withColumn(with_total, F.col("_total"))
    return res.drop("_pid", "_local", "_off", "_total")
