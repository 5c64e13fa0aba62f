"""Latest row per key.

Loads are kept, so one key has a row per load. The latest row wins; rows tied
on the load instant are ordered by their remaining columns (schema order,
ascending, nulls last, struct fields compared one by one), which makes the
choice deterministic. Spark plans ``row_number() == 1`` with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards only its
best row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def tie_order(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last ordering on every column not in ``exclude``.

    Struct columns are expanded so that their fields compare one by one.
    """
    order = []
    for field in df.schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, T.StructType):
            order += [F.col(field.name)[sub.name].asc_nulls_last()
                      for sub in field.dataType.fields]
        else:
            order.append(F.col(field.name).asc_nulls_last())
    return order


def latest_order(df: DataFrame, keys: Sequence[str], time_col: str = "ingested_at") -> list[Column]:
    """Newest first (a null instant counts as newest), then the tie order."""
    return [F.col(time_col).desc_nulls_first()] + tie_order(df, [*keys, time_col])


def latest_per_key(df: DataFrame, keys: Sequence[str] | str,
                   time_col: str = "ingested_at") -> DataFrame:
    """One row per distinct ``keys`` value: its latest row under the tie rule."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*latest_order(df, keys, time_col))
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def first_per_key(df: DataFrame, keys: Sequence[str] | str, order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value: the first under an explicit ordering."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
