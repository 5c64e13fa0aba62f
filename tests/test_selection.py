"""Percentiles found by narrowing value ranges, against sorted lists."""

import math
import random

from starmart.operators.selection import nearest_rank

FRACTIONS = {"low": 0.01, "half": 0.5, "most": 0.99, "all": 1.0}


def test_percentiles_equal_those_of_sorted_lists(spark):
    rng = random.Random(5)
    groups = {"hot": [round(rng.lognormvariate(3, 2), 2) for _ in range(5000)], "one": [7.5], None: [2.0, 1.0],
              "same": [3.0] * 50, "wide": [-1.7e308, -1e-300, 0.0, 5e-324, 1e-300, 1.0, 1.7e308]}
    rows = [(g, v, 1 + i % 3) for g, values in groups.items() for i, v in enumerate(values)]
    odd = [("hot", None, 5), ("hot", float("nan"), 5), ("hot", float("inf"), 5), ("gone", None, 1)]
    df = spark.createDataFrame(rows + odd, "g string, v double, n long")
    got = {r.g: r for r in nearest_rank(df, "g", "v", "n", FRACTIONS).collect()}
    assert set(got) == set(groups)
    for group in groups:
        values = sorted(v for g, v, n in rows if g == group for _ in range(n))
        assert got[group].total == len(values)
        for name, p in FRACTIONS.items():
            assert got[group][name] == values[math.ceil(round(p * len(values), 6)) - 1], (group, name)


def test_no_rows_give_no_groups(spark):
    assert nearest_rank(spark.createDataFrame([], "g string, v double, n long"), "g", "v", "n", FRACTIONS).count() == 0
