"""Erasing the personal data of customers from every stored table.

The rows stay, so counts, orders and revenue keep their values; only the columns that
describe the person become null. Tables are written anew and their older versions, which
still hold the data, are removed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import incremental, refresh
from starmart.sources.store import TableStore

log = logging.getLogger(__name__)

_ADDRESS = ["address_street", "address_city", "address_state", "address_zip", "address_country"]
PERSONAL_COLUMNS = {
    "stg_customers": ["name", "email", "phone", "address", "created_at"],
    "dim_customers": ["full_name", "email", "phone", *_ADDRESS, "customer_since"],
    "customer_history": ["full_name", "email", "phone", *_ADDRESS, "customer_since"],
    "mart_customer_ltv": ["full_name", "email", "address_state", "customer_since"],
}


def erase_customers(store: TableStore, ids: DataFrame) -> DataFrame:
    """Set the personal columns of the customers ``ids`` to null in the four stored tables.

    ``ids`` has a column ``customer_id``, matched as exact text; nulls and repeats in it do
    not matter. Returns per table its ``row_count`` and ``erased_rows``, the rows of erased
    customers. Running it again gives the same tables and counts.

    Loads appended to a table since it was written are merged in first. Older versions
    that the given store object wrote are removed. Those of earlier runs are not this
    run's to delete: their folders are logged as a warning, for retention tooling.
    """
    ids = ids.select("customer_id").where("customer_id is not null").distinct().withColumn("erased", F.lit(True))
    merged = {"dim_customers": incremental.latest_row_table(store, "dim_customers", "customer_id"),
              "customer_history": incremental.history_table(store)}
    counts = []
    for name, personal in PERSONAL_COLUMNS.items():
        rows = merged[name].read() if name in merged else store.read(name)
        marked = rows.join(ids, "customer_id", "left")
        clean = marked.select(*[F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c)
                                for c in rows.columns])
        if name in merged:
            merged[name].replace(clean)
        elif name in refresh.MART_TABLES:
            refresh.write_mart(store, name, clean)
        else:
            store.write(clean, name)
        left = store.remove_old_versions(name)
        if name in merged and store.exists(merged[name].parts):
            left += store.remove_old_versions(merged[name].parts, keep_current=False)
        if left:
            log.warning("older versions of %s still hold erased data: %s", name, ", ".join(left))
        found = store.read(name).join(ids, "customer_id", "left").agg(F.count(F.lit(1)), F.count("erased")).first()
        counts.append((name, *found))
    return store.spark.createDataFrame(counts, "table_name string, row_count long, erased_rows long")
