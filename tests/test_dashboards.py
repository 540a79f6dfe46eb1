"""Each page keeps its keys apart from its measures, and slicers reach every visual."""

import pytest

from marketstar import jobs
from marketstar.plans.context import SP_ROLE


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_executive_page_matches_its_reports(spark, tables):
    rows = jobs.executive_dashboard(spark, tables).collect()
    trend = {(r.year, r.month): r.value for r in rows if r.visual == "monthly_trend"}
    report = jobs.monthly_revenue_trend(spark, tables).collect()
    assert trend == {(r.year, r.month): float(r.total_revenue) for r in report}
    cards = {r.measure: r.value for r in rows if r.visual == "cards"}
    assert cards["total_revenue"] == pytest.approx(sum(trend.values()))


def test_executive_page_under_a_role_shows_its_state_only(spark, tables):
    rows = jobs.executive_dashboard(spark, tables, 2022, 2, SP_ROLE).collect()
    assert {r.member for r in rows if r.visual == "revenue_by_state"} == {"SP"}
    assert {(r.year, r.month) for r in rows if r.visual == "monthly_trend"} <= {(2022, m) for m in (4, 5, 6)}


def test_sales_page_by_month(spark, tables):
    rows = jobs.sales_dashboard(spark, tables, 2022, 5).collect()
    months = {(r.year, r.month) for r in rows if r.visual in ("category_growth", "category_monthly_trend")}
    assert months == {(2022, 5)}
    assert all(r.label is None for r in rows if r.measure not in ("growth", "state_revenue"))
    assert sum(r.value for r in rows if r.measure == "share") == pytest.approx(1)
