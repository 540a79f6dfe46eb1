"""Date selections, slicer choices and market reports against values worked out by hand; all rows are made up."""

import datetime as dt
from decimal import Decimal

import pytest

from marketstar.operators.star import Star
from marketstar.plans import choices, dashboards, markets, publish, reports
from marketstar.plans.context import EMPTY, SP_ROLE, FilterContext, apply_context, restrict


def order(oid, day, customer="c1", carrier=None, delivered=None, estimated=None):
    return (oid, customer, "delivered", day and dt.datetime.combine(day, dt.time(12)), None, carrier, delivered, estimated)


def item(oid, price, n=1, product="p1", seller="s1", limit=None):
    return (oid, n, product, seller, limit, Decimal(price), Decimal(0))


@pytest.fixture(scope="module")
def spring(make_raw):
    """Revenue of 1 on 31 January, 10 on 15 and 28 February each, 100 on 31 March, 1000 on 10 April, the last day."""
    days = {1: dt.date(2022, 1, 31), 10: dt.date(2022, 2, 15), 11: dt.date(2022, 2, 28), 100: dt.date(2022, 3, 31), 1000: dt.date(2022, 4, 10)}
    return Star(make_raw(
        shop_orders=[order(str(k), day) for k, day in days.items()],
        order_items=[item(str(k), k) for k in days],
        customers=[("c1", "u1", "01000", "city", "SP")],
    ))


def cards(star, ctx):
    row = reports.kpi_summary(star, ctx).first()
    return row.total_revenue and int(row.total_revenue), row.growth


@pytest.mark.parametrize("ctx, revenue, before", [
    (EMPTY.with_period(2022, 1), 122, 22),  # March is chosen whole, so all of February counts
    (EMPTY.with_period(2022), 1122, 122),  # the calendar ends on 10 April, so December to March
    (EMPTY.with_period(2022, 2), 1000, 100),  # ten days of April are all that the calendar has: all of March
    (FilterContext.of(month=[3]), 100, 21),
    (FilterContext.of(month_name=["March"]), 100, 21),
    (FilterContext.of(year=[2022], month=[2, 3]), 121, 22),
    (FilterContext.of(full_date=[dt.date(2022, 3, 31)]), 100, 11),  # moves to the last day of February
    (FilterContext.of(full_date=[dt.date(2022, 3, 15), dt.date(2022, 3, 29), dt.date(2022, 3, 31)]), 100, 21),
    (FilterContext.of(day_of_week=["Sunday"]), 1000, 0),
    (FilterContext.of(year=[2030]), None, 0),
])
def test_growth_compares_the_chosen_days_moved_back_a_month(spring, ctx, revenue, before):
    found, growth = cards(spring, ctx)
    assert found == revenue
    assert growth == (pytest.approx(((revenue or 0) - before) / before) if before else None)


def test_monthly_tables_follow_part_months(spring):
    part = FilterContext.of(full_date=[dt.date(2022, 3, 31), dt.date(2022, 2, 15)])
    rows = {r.month: (r.total_revenue, r.revenue_lm) for r in reports.revenue_growth(spring, part).collect()}
    assert rows == {2: (10, None), 3: (100, 11)}
    months = {r.month: (r.total_revenue, r.revenue_lm) for r in reports.revenue_growth(spring, FilterContext.of(month=[2])).collect()}
    assert months == {2: (21, 1)}


def test_every_period_choice_shows_what_its_slicers_show(spring):
    rows = {tuple(r)[:4]: r for r in choices.growth_by_period_choice(spring).collect()}
    assert rows[None, None, None, None].total_revenue == 1122
    for key in [(2022, 1, None, None), (None, None, 3, None), (2022, None, None, "Sunday   "), (None, 2, None, None)]:
        values = dict(zip(choices.PERIOD_KEYS, key))
        row = rows[key]
        assert (row.total_revenue and int(row.total_revenue), row.growth) == cards(
            spring, FilterContext.of(**{k: [v] for k, v in values.items() if v is not None})
        )


def test_pages_take_a_quarter_or_month_without_a_year(spring):
    page = dashboards.executive_page(spring, quarter=1).collect()
    assert {(r.year, r.month) for r in page if r.visual == "monthly_trend"} == {(2022, 1), (2022, 2), (2022, 3)}
    sales = dashboards.sales_page(spring, month=3).collect()
    assert {r.month for r in sales if r.visual == "category_monthly_trend"} == {3}


@pytest.fixture(scope="module")
def market(make_raw):
    d = dt.datetime
    raw = make_raw(
        customers=[("a", "ann", "01", "x", "SP"), ("b", "ann", "01", "x", "SP"), ("c", "bob", "02", "x", "RJ"), ("d", None, None, "x", None)],
        sellers=[("s1", "01", "x", "SP"), ("s2", "01", "x", "SP")],
        products=[(p, c, *[None] * 7) for p, c in (("p1", "toys"), ("p2", "books"))],
        geolocation=[("01", Decimal(lat), Decimal(lng), "x", "SP") for lat, lng in ((1, 5), (1, 5), (1, 5), (3, 6), (99, 7))]
        + [("02", Decimal(1), None, "x", "RJ")],
        shop_orders=[
            order("o1", dt.date(2022, 1, 31), "a", d(2022, 2, 2), d(2022, 2, 3, 12), d(2022, 2, 1)),
            order("o2", dt.date(2022, 2, 1), "b", d(2022, 2, 1), d(2022, 2, 5), d(2022, 2, 9)),
            order("o3", dt.date(2022, 2, 2), "c"),
            order("o4", dt.date(2022, 2, 2), "d"),
            order("o5", None, "unknown"),
        ],
        order_items=[
            item("o1", 10, 1, "p1", "s1", d(2022, 2, 5)), item("o1", 20, 2, "p2", "s2", d(2022, 2, 1)), item("o2", 30, 1, "p1"),
            item("o3", 40, 1, "p1", "s9"), item("o4", 5), item("o5", 7, 1, None),
        ],
    )
    return raw, Star(raw)


def test_returning_people_stay_in_one_cohort(market):
    rows = {(r.cohort_month.month, r.months_since): tuple(r)[2:] for r in markets.cohort_retention(market[1]).collect()}
    assert rows == {(1, 0): (1, 1, 1.0, 30), (1, 1): (1, 1, 1.0, 30), (2, 0): (1, 1, 1.0, 40)}


def test_lanes_count_an_order_once(market):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in markets.delivery_lane_performance(market[0]).collect()}
    assert rows["SP", "SP"] == (2, pytest.approx((1.5 - 0.5) / 2), pytest.approx((1.5 + 4) / 2), 1, 1)
    assert rows[None, "RJ"] == (1, None, None, 0, 0) and rows["SP", None] == (2, None, None, 0, 0)


def test_map_positions_are_medians_of_distinct_points(market):
    rows = {r.zip_code_prefix: tuple(r)[1:] for r in markets.revenue_map(market[1], market[0].geolocation).collect()}
    assert rows == {"01": (3.0, 6.0, 60, 2), "02": (None, None, 40, 1), None: (None, None, 12, 2)}


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_grouped_median_of_a_hot_group(spark, partitions):
    values = [("hot", (i * 37) % 1000, i) for i in range(1000)] + [("one", 4, 0), ("two", 1, 0), ("two", 2, 0)]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        table = spark.createDataFrame(values, "g string, v int, t int").repartition(5)
        assert {r.g: r.v for r in markets.grouped_median(table, "g", "v", "t").collect()} == {"hot": 499.5, "one": 4, "two": 1.5}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_unsold_pairs_are_expected_by_both_totals(market):
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in markets.untapped_category_states(market[1]).collect()}
    assert rows == {
        ("toys", "SP"): (40, pytest.approx(60 * 80 / 100), pytest.approx(40 / 48)), ("books", "SP"): (20, pytest.approx(12), pytest.approx(20 / 12)),
        ("toys", "RJ"): (40, pytest.approx(32), pytest.approx(40 / 32)), ("books", "RJ"): (0, pytest.approx(8), 0),
    }


def test_slicer_values_include_the_blank_choice(market):
    star = market[1]
    rows = {tuple(r)[:2]: tuple(r)[2:4] for r in choices.kpis_by_slicer_value(star).collect()}
    assert rows["customer_state", None] == (12, 2) and rows["category", "toys"] == (85, 4)
    assert rows["month_name", "February "] == (75, 3) and rows["seller_state", None] == (40, 1)
    blank = apply_context(star.sales, star, FilterContext.of(customer_state=[None]))
    assert {r.order_id for r in blank.collect()} == {"o4", "o5"}
    some = apply_context(star.sales, star, FilterContext.of(customer_state=[None, "RJ"]))
    assert {r.order_id for r in some.collect()} == {"o3", "o4", "o5"}


def test_building_a_role_starts_no_job(spark, market):
    seen = Star(market[0])
    spark.sparkContext.setJobGroup("role", "building a restricted fact")
    rows = restrict(seen, SP_ROLE).fact_order_items
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("role")) == []
    assert {r.order_id for r in rows.collect()} == {"o1", "o2"}


def test_published_pages_come_from_the_stored_star(spark, market, tmp_path, monkeypatch):
    root, star = str(tmp_path / "published"), market[1]
    pages = publish.publish_dashboards(star, root)
    assert all("published" in f for f in pages.inputFiles())
    found = {(r.role, r.page, r.visual, r.member, r.year, r.month, r.measure): r.value for r in pages.collect()}
    assert len(found) == pages.count()
    assert found["SP", "executive", "cards", None, None, None, "total_revenue"] == 60
    assert found["all", "executive", "cards", None, None, None, "total_revenue"] == 112
    assert found["SP", "operations", "segment_summary", "Others", None, None, "customers"] == 2
    raw_page = dashboards.sales_page(restrict(star, SP_ROLE)).collect()
    assert {k[2:]: v for k, v in found.items() if k[:2] == ("SP", "sales")} == {tuple(r)[:5]: r.value for r in raw_page}

    def fail(*_):
        raise RuntimeError("no pages today")

    monkeypatch.setattr(publish, "operations_rows", fail)
    with pytest.raises(RuntimeError):
        publish.publish_dashboards(star, root)
    assert publish.read_dashboards(spark, root).count() == len(found)


def test_pages_join_sold_lines_once_for_all_visuals(market):
    star = market[1]
    lines = publish.with_page_lines(Star.from_tables(star.tables()))
    for seen, role in ((lines, star), (restrict(lines, SP_ROLE), restrict(star, SP_ROLE))):
        for report in (reports.revenue_by_state, reports.top_state_by_category, reports.delivery_vs_review_by_state, reports.segment_summary):
            rows = report(seen)
            assert "Join" not in rows._jdf.queryExecution().optimizedPlan().toString()
            assert sorted(map(str, rows.collect())) == sorted(map(str, report(role).collect()))
