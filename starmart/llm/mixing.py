"""Mixing sources to target weights by entropy balancing.

Every document gets a rate, the number of copies the mix should take of it. The
rates that bring each source to its target while staying as close to one copy as
possible (in relative entropy, bounded by the most copies allowed) are an
exponential tilt of the document's size, with one multiplier per source. The
multipliers solve a convex problem by Newton's method, for all sources at once.
Rates are then rounded to whole copies so that each source ends within a document
of its target.

Only counts per source and size class enter the solver, and a source of any size
is rounded in small ranges of a pseudo-random order, so no task handles a whole
source. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
# Size classes per doubling of a document's size.
CLASSES = 8
NEWTON_STEPS = 60
# Documents in one range of the pseudo-random order.
RANGE_DOCS = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The size that the mix should take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row each. The sources, in
    code point order with null last, get the ``weights`` in turn, repeating.
    Together they get ``share`` of all sizes by weight. No source gets more than
    ``most`` times its own size; what is over goes to the others by weight.
    """
    everywhere = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                       (turn % len(weights) + 1).cast("int")))
    bound = most * F.col("source_size")
    # Sources reach their bound in this order as the common level rises.
    filling = Window.orderBy(bound / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(bound).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everywhere) - before) / left
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everywhere))
            .select("source", "source_size", F.least(bound, F.col("weight") * F.col("level")).alias("target")))


def _rate(multiplier: Column, relative_size: Column, most: float) -> Column:
    return most / (1 + (most - 1) * F.exp(-multiplier * relative_size))


def _multiplier(classes: Column, target: Column, most: float) -> Column:
    """Newton's method on one source's size classes, kept inside a shrinking bracket."""
    def step(state: Column, _: Column) -> Column:
        at = state["at"]
        slope = F.aggregate(classes, F.struct(F.lit(0.0).alias("size"), F.lit(1e-9).alias("slope")), lambda sums, c: F.struct(
            (sums["size"] + c["size"] * _rate(at, c["relative"], most)).alias("size"),
            (sums["slope"] + c["size"] * c["relative"] * _rate(at, c["relative"], most)
             * (1 - _rate(at, c["relative"], most) / most)).alias("slope")))
        return F.element_at(F.transform(F.array(slope), lambda s: _narrowed(state, s, target)), 1)

    start = F.struct(F.lit(0.0).alias("at"), F.lit(-700.0).alias("low"), F.lit(700.0).alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, step)["at"]


def _narrowed(state: Column, sums: Column, target: Column) -> Column:
    low = F.when(sums["size"] < target, state["at"]).otherwise(state["low"])
    high = F.when(sums["size"] < target, state["high"]).otherwise(state["at"])
    newton = state["at"] + (target - sums["size"]) / sums["slope"]
    return F.struct(F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("at"),
                    low.alias("low"), high.alias("high"))


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: int = 2, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many copies of each document bring the sources to their target sizes.

    A document's size is its number of words (runs of characters other than ASCII
    white space; null texts have none). For ``weights``, ``share`` and ``most`` see
    ``source_targets``. Returns, per row of ``docs``: the id, ``source``, ``size``,
    ``source_size``, ``target``, ``rate``, ``copies`` (0 to ``most``) and ``taken``,
    the words taken with repeats. The same input gives the same copies again;
    rows that repeat an id, a source and a size (without an id: a text) get equal copies.
    """
    shared_dir(docs.sparkSession)
    sized = docs.select(
        F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
        F.coalesce(F.regexp_count(F.col(f"`{text_col}`").cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.when(F.col(f"`{id_col}`").isNull(), F.xxhash64(F.col(f"`{text_col}`").cast("string"))).alias("content")
    ).withColumn("class", F.floor(F.log2(F.greatest("size", F.lit(1))) * CLASSES).cast("int")).checkpoint()
    classes = sized.groupBy("source", "class").agg(F.sum("size").cast("double").alias("size"),
                                                   F.count(F.lit(1)).alias("docs"))
    relative = F.pow(F.lit(2.0), F.col("class") / CLASSES)
    sources = classes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("docs").alias("docs"),
        F.collect_list(F.struct("size", relative.alias("relative"))).alias("classes"))
    mean = F.greatest(F.col("source_size") / F.col("docs"), F.lit(1.0))
    solved = (source_targets(sources.select("source", "source_size"), weights, share, most)
              .join(sources.select(F.col("source").alias("s"), "docs", mean.alias("mean"),
                                   F.transform("classes", lambda c: F.struct(
                                       c["size"].alias("size"), (c["relative"] / mean).alias("relative"))).alias("classes")),
                    F.col("source").eqNullSafe(F.col("s")))
              .select("s", F.col("source_size").cast("long").alias("source_size"), "target", "docs", "mean",
                      _multiplier(F.col("classes"), F.col("target"), most).alias("multiplier")).checkpoint())

    # Each document has a fixed pseudo-random place in its source. Those whose rate has the
    # larger fraction tend to come first; they get one more copy until the target is reached.
    # Documents without an id are told apart by their text.
    chance = (F.xxhash64("id", "source", "size", "content") / F.lit(2.0 ** 64) + 0.5)
    rated = (sized.join(solved, F.col("source").eqNullSafe(F.col("s")))
             .withColumn("rate", _rate(F.col("multiplier"), F.pow(F.lit(2.0), F.col("class") / CLASSES) / F.col("mean"), most))
             .withColumn("whole", F.least(F.floor("rate"), F.lit(most - 1)))
             .withColumn("place", chance / (chance + F.col("rate") - F.col("whole") + 1e-12))
             .withColumn("range", F.floor(F.col("place") * (1 + F.floor(F.col("docs") / RANGE_DOCS)))))
    ranges = rated.groupBy("s", "range").agg(F.sum("size").alias("size"), F.sum(F.col("whole") * F.col("size")).alias("whole"),
                                             F.first("target").alias("target"))
    missing = F.col("target") - F.sum("whole").over(Window.partitionBy("s"))
    upto = F.sum("size").over(Window.partitionBy("s").orderBy("range"))
    last = (ranges.select("s", "range", (missing - upto + F.col("size")).alias("missing"), "size")
            .where("missing > 0").groupBy("s").agg(F.max(F.struct("range", "missing")).alias("last"))
            .select(F.col("s").alias("t"), F.col("last.range").alias("last"), F.col("last.missing").alias("missing")))
    inside = rated.join(last, F.col("s").eqNullSafe(F.col("t")) & (F.col("range") == F.col("last")))
    # In the last range, documents are taken in turn while they fit; the one whose size
    # comes closest to what is then still missing closes the gap.
    source = Window.partitionBy("s")
    turns = (inside.select("s", "last", "place", "missing", "size",
                           F.sum("size").over(source.orderBy("place", "id")).alias("so_far"))
             .withColumn("fits", F.col("so_far") <= F.col("missing"))
             .withColumn("gap", F.col("missing") - F.coalesce(F.max(F.when(F.col("fits"), F.col("so_far"))).over(source), F.lit(0)))
             .withColumn("off", F.abs(F.col("size") - F.col("gap"))))
    ends = turns.groupBy(F.col("s").alias("t"), "last").agg(
        F.max(F.when(F.col("fits"), F.col("place"))).alias("end"),
        F.min(F.when(~F.col("fits") & (F.col("off") < F.col("gap")), F.struct("off", "place")))["place"].alias("closing"))
    one_more = (F.col("range") < F.col("last")) | (F.col("range") == F.col("last")) & (
        F.coalesce(F.col("place") <= F.col("end"), F.lit(False)) | F.col("place").eqNullSafe(F.col("closing")))
    copies = F.col("whole") + F.when(one_more, 1).otherwise(0)
    return (rated.join(ends, F.col("s").eqNullSafe(F.col("t")), "left")
            .withColumn("copies", copies.cast("int"))
            .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "rate", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
