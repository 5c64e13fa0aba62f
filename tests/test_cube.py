"""The sales cube counts orders and buyers whose attributes are missing."""

import datetime as dt
from itertools import combinations

from starmart.plans.cube import ATTRIBUTES, sales_cube


def test_cube_equals_counting_each_subset(spark):
    january, february = dt.date(2024, 1, 5), dt.date(2024, 2, 7)
    orders = [("c1", "p1", january), ("c1", "p1", january), ("c1", "p2", january), ("c1", "p1", february), ("c2", "p1", None),
              ("c2", "unlisted", january), ("c3", "p2", february), ("unknown", "p3", february), (None, "p1", january),
              (None, "unlisted", None)]
    fact = spark.createDataFrame([(*order, 2, 1.5, "completed", True) for order in orders],
                                 "customer_id string, product_id string, order_date date, quantity long, total_price double, "
                                 "status string, price_is_valid boolean")
    categories = {"p1": "tools", "p2": "toys", "p3": None}
    buyers = {"c1": ("NY", "VIP"), "c2": (None, "Loyal"), "c3": ("NY", "Loyal")}
    products = spark.createDataFrame([*categories.items()], "product_id string, category string")
    ltv = spark.createDataFrame([(c, *values) for c, values in buyers.items()],
                                "customer_id string, address_state string, customer_segment string")
    want = {}
    for customer, product, day in orders:
        values = dict(zip(ATTRIBUTES, (day and day.replace(day=1), categories.get(product), *buyers.get(customer, (None, None)))))
        for subset in (s for n in range(5) for s in combinations(ATTRIBUTES, n)):
            key = (",".join(subset), *[values[a] if a in subset else None for a in ATTRIBUTES])
            want.setdefault(key, []).append(customer)
    found = {tuple(row[:5]): tuple(row[5:]) for row in sales_cube(fact, products, ltv).collect()}
    assert found == {key: (len(c), len({*c} - {None}), 2 * len(c), len(c) * 3 / 2) for key, c in want.items()}
    assert sales_cube(fact.limit(0), products, ltv).isEmpty()
