"""Data-quality checks as data.

A check is an integer metric with a polarity: ``expect_zero`` checks pass on
0, the others on a positive value. A suite evaluates every check and returns
report rows ``(layer, position, check, observed, passed)``; metrics over the
same table share one aggregation, so each table is scanned once per suite.
A separate gate raises :class:`DataQualityError` on the first failure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import schemas


class DataQualityError(Exception):
    """A gating check failed; carries the check name and observed value."""

    def __init__(self, check: str, observed, report: list | None = None):
        super().__init__(f"data-quality check failed: {check} = {observed}")
        self.check = check
        self.observed = observed
        self.report = report or []


@dataclass(frozen=True)
class Check:
    """One check: ``metric`` is an aggregate Column over ``table`` giving an integer."""

    name: str
    table: DataFrame
    metric: Column
    expect_zero: bool = True


def row_count() -> Column:
    return F.count(F.lit(1))


def null_count(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def negative_count(col: str) -> Column:
    return F.count_if(F.col(col) < 0)


def duplicate_key_count(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: number of distinct ``key`` values on more than one row.

    A null key forms one group, as in SQL ``GROUP BY``. The per-key counts
    are combined map-side, so a hot key costs one partial row per task.
    """
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.count_if(F.col("_n") > 1).alias("observed")))


def orphan_count(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """One-row frame: fact rows whose ``key`` matches no ``dim`` row (null keys included)."""
    return (fact.select(key).join(dim.select(key), key, "left_anti")
                .agg(F.count(F.lit(1)).alias("observed")))


def _passes(observed: Column, expect_zero: bool) -> Column:
    ok = (observed == 0) if expect_zero else (observed > 0)
    return F.coalesce(ok, F.lit(False))


def report(spark: SparkSession, layer: str, checks: list[Check | tuple]) -> DataFrame:
    """Evaluate checks and return one report row per check, in list order.

    ``checks`` holds :class:`Check` objects or ``(name, one_row_df, expect_zero)``
    tuples whose frame has an ``observed`` column. Checks on the same table
    object are fused into one aggregation.
    """
    groups: dict[int, list[tuple[int, Check]]] = {}
    frames: list[DataFrame] = []
    for pos, chk in enumerate(checks, start=1):
        if isinstance(chk, Check):
            groups.setdefault(id(chk.table), []).append((pos, chk))
        else:
            name, frame, expect_zero = chk
            frames.append(frame.select(
                F.lit(layer).alias("layer"), F.lit(pos).cast("int").alias("position"),
                F.lit(name).alias("check"), F.col("observed").cast("long").alias("observed"),
                _passes(F.col("observed"), expect_zero).alias("passed")))
    for members in groups.values():
        table = members[0][1].table
        agg = table.agg(*[c.metric.cast("long").alias(f"m{pos}") for pos, c in members])
        rows = [F.struct(F.lit(pos).cast("int").alias("position"), F.lit(c.name).alias("check"),
                         F.col(f"m{pos}").alias("observed"),
                         _passes(F.col(f"m{pos}"), c.expect_zero).alias("passed"))
                for pos, c in members]
        frames.append(agg.select(F.lit(layer).alias("layer"), F.inline(F.array(*rows))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return (out.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CHECK_REPORT.fields])
               .orderBy("position"))


def custom_check(spark: SparkSession, description: str, metric_frame: DataFrame,
                 expect_zero: bool = True, layer: str = "custom") -> DataFrame:
    """Report row for a user-defined check; ``metric_frame`` has one row, one integer column."""
    value = metric_frame.select(F.col(metric_frame.columns[0]).alias("observed"))
    return report(spark, layer, [(description, value, expect_zero)])


def collect_report(report_df: DataFrame) -> list[dict]:
    """The report rows in layer and position order (a suite has a handful of rows)."""
    return [r.asDict() for r in report_df.orderBy("position").collect()]


def gate(report_rows: list[dict]) -> None:
    """Raise :class:`DataQualityError` naming the first failed check, if any."""
    for row in report_rows:
        if not row["passed"]:
            raise DataQualityError(row["check"], row["observed"], report_rows)
