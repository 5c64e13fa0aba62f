"""Marts stored for lookups: exact values, null apart from empty text, few folders read."""

from decimal import Decimal

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans import lookup
from starmart.sources.store import TableStore
from tests.conftest import sf_dir


def test_lookup_reads_part_of_the_mart_and_finds_exact_values(spark, tmp_path):
    # Made-up customers; states differ in case, spaces, emptiness and null.
    states = ["NY", "ny", " NY", "", None, "CA", "TX"]
    rows = [(f"c{i}", states[i % 7], "gold" if i % 2 else None, Decimal(i)) for i in range(700)]
    mart = spark.createDataFrame(rows, "customer_id string, address_state string, "
                                       "customer_segment string, lifetime_value decimal(18,2)")
    store = TableStore(spark, str(tmp_path / "wh"))
    assert lookup.store_for_lookup(store, "mart_customer_ltv", mart) == 700
    stored = store.read("mart_customer_ltv")
    for state in states:
        found = lookup.look_up(stored, "address_state", state)
        assert found.columns == mart.columns
        assert {tuple(r) for r in found.collect()} == {r for r in rows if r[1] == state}
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "address_state_bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_fact_lookups_read_few_files(spark, tmp_path):
    fact = jobs.fact(spark, sf_dir("sf0.01"))
    store = TableStore(spark, str(tmp_path / "wh"))
    lookup.store_fact_for_lookup(store, fact)
    assert lookup.store_fact_for_lookup(store, fact) == fact.count()
    stored = store.read("fact_orders")
    assert lookup.whole_fact(stored).exceptAll(fact).count() == 0
    files = len(stored.inputFiles())
    for column in lookup.FACT_LOOKUPS:
        # A value with few orders, and null.
        rare = fact.where(F.col(column).isNotNull()).groupBy(column).count().orderBy("count", column).first()[0]
        for value in (rare, None):
            got = lookup.look_up_orders(stored, column, value)
            want = fact.where(F.col(column).eqNullSafe(F.lit(value)))
            assert got.count() == want.count() and got.exceptAll(want).count() == 0
        place = stored.where(F.col(column).eqNullSafe(F.lit(rare))).select(f"{column}_place").first()[0]
        ranges = stored.groupBy(F.input_file_name()).agg(F.min(f"{column}_place").alias("low"), F.max(f"{column}_place").alias("high"))
        assert ranges.where(F.lit(place).between(F.col("low"), F.col("high"))).count() <= files / 2
