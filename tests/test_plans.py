"""Plan shape: no keyless joins, no Python in batch reports, filters and pruning reach the scans."""

import pytest

from marketstar import jobs
from marketstar.reference_sql import reference_sql

BATCH_QUERIES = sorted(set(reference_sql()) - {"load_raw_tables", "refresh_star_schema", "live_kpi_refresh",
                                                "revenue_threshold"})


def plan_text(spark, df) -> str:
    return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_cartesian_product_and_no_python(spark, data_root, name):
    text = plan_text(spark, getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas"):
        assert operator not in text, f"{name} plans {operator}"


def test_status_filter_and_column_pruning_reach_the_scans(spark, data_root):
    text = plan_text(spark, jobs.top_categories(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(order_status,delivered)" in text
    items_scan = [line for line in text.splitlines() if "ReadSchema" in line and "price" in line]
    assert items_scan == ["ReadSchema: struct<order_id:string,product_id:string,price:decimal(10,2)>"]


def test_period_slicer_is_pushed_to_the_order_scan(spark, data_root):
    text = plan_text(spark, jobs.top_categories_in_quarter(spark, f"{data_root}/sf0.001"))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "order_purchase_timestamp" in line]
    assert pushed and "GreaterThanOrEqual(order_purchase_timestamp" in pushed[0]


@pytest.mark.parametrize("name", ["revenue_by_category_state", "top_state_by_category", "category_rank_by_state", "state_revenue_growth"])
def test_revenue_is_not_grouped_by_customer_next_to_other_keys(spark, data_root, name):
    text = plan_text(spark, getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    keys = [line for line in text.splitlines() if line.startswith("Keys [")]
    assert keys and not any("customer_id" in line for line in keys)


@pytest.mark.parametrize("name", ["payment_method_mix", "period_hierarchy", "kpis_by_slicer_value", "late_order_list"])
def test_tables_are_scanned_once(spark, data_root, name):
    text = plan_text(spark, getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    scans = [line for line in text.splitlines() if line.startswith("Location") and "/order_items.parquet" in line]
    orders = [line for line in text.splitlines() if line.startswith("Location") and "/shop_orders.parquet" in line]
    assert len(scans) == (name != "late_order_list") and len(orders) == 1
