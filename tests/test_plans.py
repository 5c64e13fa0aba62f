"""Physical plan properties: pushed filters, pruned columns, no Expand, no Python in the core."""

import pytest

from starmart import jobs
from starmart.plans import cube, marts, sales
from starmart.sources.csv_lines import ORDER_COLUMNS, parse_csv_lines
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def test_region_filter_reaches_the_scan(spark, folder):
    plan = jobs.dim_products(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,US)]" in plan


def test_as_of_filter_reaches_the_scan(spark, folder):
    plan = jobs.fact_orders_as_of(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "LessThanOrEqual(ingested_at," in plan


def test_projection_is_pruned_at_the_scan(spark, folder):
    plan = jobs.status_value_audit(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:string,status:string>" in plan


@pytest.mark.parametrize("report", [marts.build_mart_daily_revenue, marts.product_sales, marts.customer_sales,
                                    sales.revenue_by_month])
def test_order_figures_have_no_expand_and_no_python(spark, folder, report):
    plan = _plan(report(jobs.fact(spark, folder)))
    assert "HashAggregate" in plan and "FileScan" in plan
    assert "Expand" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_dedup_limits_rows_before_the_shuffle(spark, folder):
    plan = jobs.fact(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_csv_fields_are_looked_up_once_a_line(spark):
    lines = spark.createDataFrame([("a.csv", 0, "order_id,quantity"), ("a.csv", 1, "1,2")],
                                  "file_name string, line_no long, line string")
    plan = parse_csv_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at(") == len(ORDER_COLUMNS)


def test_cube_does_not_copy_buyers_for_every_subset(spark, folder):
    plan = _plan(cube.sales_cube(jobs.fact(spark, folder), jobs.dim_products(spark, folder), jobs.customer_mart(spark, folder)))
    assert "Expand" not in plan and "distinct" not in plan
