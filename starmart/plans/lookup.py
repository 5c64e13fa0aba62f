"""Tables stored for quick lookups by one column's value.

Marts are laid out in folders by a small hash of each lookup column, so a lookup
opens only the folders that can hold its value. Hashes keep empty text apart
from null, and their number stays the same however many values there are.

The order fact is looked up by customer, product or date. One sort order serves only one
of them, so its rows follow a curve through all three: each column's hash gives a few
bits, and the rows are sorted by these bits taken in turns. Every stretch of the curve,
and so every file and every page in it, holds a small range of each column's hashes.
Parquet keeps those ranges, and a lookup skips what cannot hold its value. With F files,
a lookup reads about F^(2/3) of them. A value with a large share of all orders lies in
as many files as its rows fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import materialize
from starmart.sources.store import TableStore

# Per mart: its key, its lookup columns and the amount that reports add up.
LOOKUPS = {
    "mart_customer_ltv": ("customer_id", ("customer_segment", "address_state"), "lifetime_value"),
    "mart_top_products": ("product_id", ("category",), "gross_revenue"),
}
BUCKETS = 32


def _bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(BUCKETS)).cast("int")


def store_for_lookup(store: TableStore, name: str, mart: DataFrame) -> int:
    """Store a mart laid out by its lookup columns; returns its row count.

    Rows are spread by range of folder and key first, so that a task writes to
    few folders and a very common value is written by several tasks.
    """
    key, columns, _ = LOOKUPS[name]
    folders = {f"{c}_bucket": _bucket(F.col(c)) for c in columns}
    tasks = int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = mart.withColumns(folders).repartitionByRange(tasks, *folders, key)
    return store.write(rows, name, key=key, partition_by=list(folders))


def look_up(stored: DataFrame, column: str, value: str | None) -> DataFrame:
    """The stored mart's rows with exactly this value (or null), reading only its folders."""
    wanted = F.lit(value).cast("string")
    return (stored.where((F.col(f"{column}_bucket") == _bucket(wanted)) & F.col(column).eqNullSafe(wanted))
            .drop(*[c for c in stored.columns if c.endswith("_bucket")]))


def lookup_totals(store: TableStore) -> DataFrame:
    """Rows and revenue that a lookup of each value returns, for every lookup column.

    The values (states, segments, categories) come back to the driver, which looks
    each one up; all lookups run as one job.
    """
    totals = None
    for name, (_, columns, amount) in LOOKUPS.items():
        stored = store.read(name)
        for column in columns:
            for value in [row[0] for row in stored.select(column).distinct().collect()]:
                found = look_up(stored, column, value).agg(
                    F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                    F.lit(value).cast("string").alias("value"), F.count(F.lit(1)).alias("row_count"),
                    F.sum(amount).cast("decimal(18,2)").alias("revenue"))
                totals = found if totals is None else totals.unionByName(found)
    return totals


# Lookup columns of the order fact, and the bits that each gives to the curve.
FACT_LOOKUPS = ("customer_id", "product_id", "order_date")
CURVE_BITS = 10
# Files that the fact is stored in: as many as its rows fill, but at least some to skip.
FILE_ROWS = 2_000_000
LEAST_FILES = 64


def _place(value: Column) -> Column:
    """The place of a value in its column's range of hashes; null has one of its own."""
    return F.pmod(F.xxhash64(value.cast("string")), F.lit(1 << CURVE_BITS)).cast("int")


def store_fact_for_lookup(store: TableStore, fact: DataFrame) -> int:
    """Store ``fact_orders`` for lookups by customer, product and date; returns its row count.

    The version stored before is replaced. Files are cut by range of the curve, which also
    spreads a product or customer with many orders over several tasks.
    """
    places = {f"{c}_place": _place(F.col(c)) for c in FACT_LOOKUPS}
    curve = F.lit(0).cast("long")
    for bit in range(CURVE_BITS):
        for turn, name in enumerate(places):
            taken = F.shiftright(name, bit).bitwiseAND(F.lit(1)).cast("long")
            curve = curve.bitwiseOR(F.shiftleft(taken, bit * len(places) + turn))
    fact = materialize(fact)
    files = max(LEAST_FILES, -(-fact.count() // FILE_ROWS))
    rows = fact.withColumns(places).withColumn("curve", curve).repartitionByRange(files, "curve", "order_id")
    return store.write(rows.sortWithinPartitions("curve", "order_id").drop("curve"), "fact_orders", key="order_id")


def look_up_orders(stored: DataFrame, column: str, value) -> DataFrame:
    """The stored fact's rows with exactly this customer, product or date (or null)."""
    if column not in FACT_LOOKUPS:
        raise ValueError(f"the fact is stored for lookups by {', '.join(FACT_LOOKUPS)}, not {column}")
    wanted = F.lit(value).cast(stored.schema[column].dataType)
    return whole_fact(stored.where((F.col(f"{column}_place") == _place(wanted)) & F.col(column).eqNullSafe(wanted)))


def whole_fact(stored: DataFrame) -> DataFrame:
    """The stored fact without the columns that only serve lookups."""
    return stored.drop(*[f"{c}_place" for c in FACT_LOOKUPS])
