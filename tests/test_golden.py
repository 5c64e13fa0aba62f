"""A hand-made staging set whose marts and check values were worked out by hand.

The rows are made up for the test: a superseded order, half-cent means, a
zero-revenue day, date gaps, rank and quartile ties, an orphan customer,
an EU-only product, status spellings, one-cent price errors and nulls.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.plans import marts, models, quality

OLDER = dt.datetime(2024, 2, 1, 6, 0, tzinfo=dt.timezone.utc)
NEWER = dt.datetime(2024, 2, 2, 6, 0, tzinfo=dt.timezone.utc)
D = Decimal

CUSTOMERS = [("C1", "Old", "old@example.com", OLDER), ("C1", "Ann", " Ann@Example.COM ", NEWER),
             ("C2", "Bo", "bo@example.com", NEWER), ("C3", "Cy", "cy@example.com", NEWER),
             ("C4", "Di", "di@example.com", NEWER), ("C5", "Ed", "ed@example.com", NEWER),
             ("C6", "Flo", "flo@example.com", NEWER)]
PRODUCTS = [("P1", " Lamp ", " Home", "US", OLDER), ("P1", "Lampe", "Home", "EU", NEWER),
            ("P2", "Desk", "Home", "US", NEWER), ("P3", "Ball", "Sports", "US", NEWER),
            ("P4", "Atlas", "Books", "US", NEWER), ("P9", "Velo", "Sports", "EU", NEWER)]
ORDERS = [
    ("O01", "C1", "P1", 1, 99.00, 99.00, "2024-01-01", "completed", OLDER),
    ("O01", "C1", "P1", 1, 10.01, 10.01, "2024-01-01", "completed", NEWER),
    ("O02", "C2", "P1", 1, 10.04, 10.04, "2024-01-01", "completed", NEWER),
    ("O03", "C3", "P3", 1, 0.00, 0.00, "2024-01-02", "completed", NEWER),
    ("O04", "C1", "P2", 2, 25.00, 50.00, "2024-01-03", "completed", NEWER),
    ("O05", "C4", "P3", 4, 10.00, 40.00, "2024-01-10", "completed", NEWER),
    ("O06", "C5", "P3", 1, 10.00, 10.00, "2024-01-11", "completed", NEWER),
    ("O07", "C5", "P1", 3, 10.00, 30.00, "2024-01-12", "completed", NEWER),
    ("O08", "C9", "P1", 1, 20.00, 20.00, "2024-01-13", "completed", NEWER),
    ("O09", "C2", "P9", 1, 5.00, 5.00, "2024-01-14", "completed", NEWER),
    ("O10", "C6", "P4", 1, 15.00, 15.00, "2024-01-14", "returned", NEWER),
    ("O11", "C6", "P4", 1, 15.00, 15.00, "2024-01-14", "Completed", NEWER),
    ("O12", "C6", "P4", 1, 20.00, 20.01, "2024-01-14", "completed", NEWER),
    ("O13", "C6", "P4", 1, 10.00, 10.01, "2024-01-14", "cancelled", NEWER),
    ("O14", "C6", "P4", 1, None, 10.00, "2024-01-14", "completed", NEWER),
    ("O15", "C6", "P4", 1, 10.00, 10.00, None, "cancelled", NEWER),
]


@pytest.fixture(scope="module")
def staged(spark):
    address = "struct<street:string,city:string,state:string,zip:string,country:string>"
    customers = spark.createDataFrame(
        [(c, n, e, "555-0100", ("1 Main St", "Town", "NY", "01234", "US"), "2023-05-01T08:00:00",
          t) for c, n, e, t in CUSTOMERS],
        f"customer_id string, name string, email string, phone string, address {address}, "
        "created_at string, ingested_at timestamp")
    products = spark.createDataFrame(
        [(p, n, c, 9.99, 10, "Acme", r, t) for p, n, c, r, t in PRODUCTS],
        "product_id string, name string, category string, unit_price double, "
        "stock_quantity long, supplier string, region string, ingested_at timestamp")
    orders = spark.createDataFrame(
        ORDERS, "order_id string, customer_id string, product_id string, quantity long, "
                "unit_price double, total_price double, order_date string, status string, "
                "ingested_at timestamp")
    fact = models.build_fact_orders(orders)
    return {"orders": orders, "customers": customers, "products": products, "fact": fact,
            "dim_customers": models.build_dim_customers(customers),
            "dim_products": models.build_dim_products(products)}


def test_dimensions_and_price_flags(staged):
    dc = {r.customer_id: r for r in staged["dim_customers"].collect()}
    assert sorted(dc) == ["C1", "C2", "C3", "C4", "C5", "C6"]
    assert (dc["C1"].full_name, dc["C1"].email) == ("Ann", "ann@example.com")
    dp = {r.product_id: r for r in staged["dim_products"].collect()}
    assert sorted(dp) == ["P1", "P2", "P3", "P4"]
    assert (dp["P1"].product_name, dp["P1"].category) == ("Lamp", "Home")
    flags = {r.order_id: r.price_is_valid for r in staged["fact"].collect()}
    assert len(flags) == 15
    assert flags["O12"] is False and flags["O13"] is True and flags["O14"] is None


def test_daily_revenue(staged):
    got = [tuple(r) for r in marts.build_mart_daily_revenue(staged["fact"])
           .orderBy("order_date").collect()]
    want = [
        (dt.date(2024, 1, 1), 2, 2, D("20.05"), D("10.03"), 2, D("20.05"), None),
        (dt.date(2024, 1, 2), 1, 1, D("0.00"), D("0.00"), 1, D("20.05"), D("-100.00")),
        (dt.date(2024, 1, 3), 1, 1, D("50.00"), D("50.00"), 2, D("70.05"), None),
        (dt.date(2024, 1, 10), 1, 1, D("40.00"), D("40.00"), 4, D("110.05"), D("-20.00")),
        (dt.date(2024, 1, 11), 1, 1, D("10.00"), D("10.00"), 1, D("120.05"), D("-75.00")),
        (dt.date(2024, 1, 12), 1, 1, D("30.00"), D("30.00"), 3, D("150.05"), D("200.00")),
        (dt.date(2024, 1, 13), 1, 1, D("20.00"), D("20.00"), 1, D("170.05"), D("-33.33")),
        (dt.date(2024, 1, 14), 1, 1, D("5.00"), D("5.00"), 1, D("155.00"), D("-75.00")),
    ]
    assert got == want


def test_top_products(staged):
    got = {r.product_id: (r.total_orders, r.units_sold, r.gross_revenue, r.avg_selling_price,
                          r.unique_buyers, r.revenue_rank, r.volume_rank, r.category_rank)
           for r in marts.build_mart_top_products(staged["fact"], staged["dim_products"]).collect()}
    assert got == {"P1": (4, 6, D("70.05"), D("12.51"), 4, 1, 1, 1),
                   "P2": (1, 2, D("50.00"), D("25.00"), 1, 2, 3, 2),
                   "P3": (3, 6, D("50.00"), D("6.67"), 3, 2, 1, 1)}


def test_customer_ltv(staged):
    df = marts.build_mart_customer_ltv(staged["fact"], staged["dim_customers"])
    got = [(r.customer_id, r.total_orders, r.lifetime_value, r.avg_order_value,
            r.first_order_date, r.last_order_date, r.active_days, r.customer_segment,
            r.ltv_quartile) for r in df.orderBy(*marts.customer_ltv_order()).collect()]
    d = dt.date
    assert got == [
        ("C1", 2, D("60.01"), D("30.01"), d(2024, 1, 1), d(2024, 1, 3), 2, "VIP", 1),
        ("C4", 1, D("40.00"), D("40.00"), d(2024, 1, 10), d(2024, 1, 10), 0, "VIP", 1),
        ("C5", 2, D("40.00"), D("20.00"), d(2024, 1, 11), d(2024, 1, 12), 1, "Loyal", 2),
        ("C2", 2, D("15.04"), D("7.52"), d(2024, 1, 1), d(2024, 1, 14), 13, "Occasional", 3),
        ("C3", 1, D("0.00"), D("0.00"), d(2024, 1, 2), d(2024, 1, 2), 0, "At Risk", 4)]


def test_all_sixteen_checks(spark, staged):
    def observed(report):
        return [(r.check, r.observed, r.passed) for r in report.orderBy("position").collect()]
    fact = staged["fact"]
    assert observed(quality.staging_checks(spark, staged["orders"], staged["customers"],
                                           staged["products"])) == [
        ("stg_orders_rows", 16, True), ("stg_customers_rows", 7, True),
        ("stg_products_rows", 6, True), ("stg_orders_duplicate_keys", 1, False),
        ("stg_customers_duplicate_keys", 1, False)]
    assert observed(quality.model_checks(spark, staged["dim_customers"], staged["dim_products"],
                                         fact)) == [
        ("dim_customers_rows", 6, True), ("dim_products_rows", 4, True),
        ("fact_orders_rows", 15, True), ("fact_orphan_customers", 1, False),
        ("fact_orphan_products", 1, False), ("fact_null_order_dates", 1, False)]
    assert observed(quality.mart_checks(
        spark, marts.build_mart_daily_revenue(fact),
        marts.build_mart_top_products(fact, staged["dim_products"]),
        marts.build_mart_customer_ltv(fact, staged["dim_customers"]))) == [
        ("mart_daily_revenue_rows", 8, True), ("mart_top_products_rows", 3, True),
        ("mart_customer_ltv_rows", 5, True), ("daily_negative_revenue", 0, True),
        ("customer_negative_ltv", 0, True)]
    assert fact.where(F.col("order_id") == "O01").first().unit_price == 10.01
