"""Schemas of the staging, model and mart tables."""

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
TS, TSNTZ, DATE = T.TimestampType(), T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ADDRESS = _schema(("street", S), ("city", S), ("state", S), ("zip", S), ("country", S))
ADDRESS_FIELDS = ["street", "city", "state", "zip", "country"]

# Staging tables as the loads deliver them (every load kept).
ORDER_FEED = _schema(("order_id", S), ("customer_id", S), ("product_id", S), ("quantity", L),
                     ("unit_price", D), ("total_price", D), ("order_date", S), ("status", S),
                     ("ingested_at", TS))
CUSTOMER_FEED = _schema(("customer_id", S), ("name", S), ("email", S), ("phone", S),
                        ("address", ADDRESS), ("created_at", S), ("ingested_at", TS))
CUSTOMER_STAGED_FLAT = _schema(("customer_id", S), ("name", S), ("email", S), ("phone", S),
                               ("created_at", S), ("address_street", S), ("address_city", S),
                               ("address_state", S), ("address_zip", S), ("address_country", S),
                               ("ingested_at", TS))
CATALOG_SHEETS = _schema(("product_id", S), ("name", S), ("category", S), ("unit_price", D),
                         ("stock_quantity", L), ("supplier", S), ("region", S), ("ingested_at", TS))

# Star schema.
FACT_ORDERS = _schema(("order_id", S), ("customer_id", S), ("product_id", S), ("quantity", L),
                      ("unit_price", D), ("total_price", D), ("order_date", DATE), ("status", S),
                      ("price_is_valid", B), ("ingested_at", TS))
DIM_CUSTOMERS = _schema(("customer_id", S), ("full_name", S), ("email", S), ("phone", S),
                        ("address_street", S), ("address_city", S), ("address_state", S),
                        ("address_zip", S), ("address_country", S), ("customer_since", TSNTZ),
                        ("ingested_at", TS))
DIM_PRODUCTS = _schema(("product_id", S), ("product_name", S), ("category", S), ("unit_price", D),
                       ("stock_quantity", L), ("supplier", S), ("region", S), ("ingested_at", TS))

# Check reports.
CHECK_REPORT = _schema(("layer", S), ("position", T.IntegerType()), ("check", S),
                       ("observed", L), ("passed", B))
TABLE_COUNTS = _schema(("table_name", S), ("row_count", L))
