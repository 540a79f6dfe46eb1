"""Properties that must hold for any input, on generated tables.

The generated orders, lines, payments and reviews are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketstar.operators import checks
from marketstar.operators.star import Star
from marketstar.plans import reports as rp
from marketstar.plans.context import FilterContext
from marketstar.sources.raw import RawTables

CATEGORIES = ["cama_mesa_banho", "beleza_saude", "esporte_lazer", None]
STATES = ["SP", "RJ", "MG", None]
STATUSES = ["delivered", "delivered", "delivered", "canceled", "Delivered"]

orders_strategy = st.lists(
    st.tuples(
        st.integers(0, 5),  # customer
        st.sampled_from(STATUSES),
        st.integers(0, 500),  # purchase day offset
        st.lists(st.tuples(st.integers(0, 6), st.integers(1, 5000)), min_size=0, max_size=3),  # lines
        st.lists(st.integers(1, 3), min_size=0, max_size=3),  # payment sequences
    ),
    min_size=1,
    max_size=25,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def build(make_raw, orders) -> RawTables:
    start = dt.datetime(2021, 11, 20, 9, 30)
    shop_orders, items, payments, reviews = [], [], [], []
    for i, (cust, status, day, lines, seqs) in enumerate(orders):
        oid = f"o{i}"
        ts = start + dt.timedelta(days=day, hours=i % 7)
        shop_orders.append((oid, f"c{cust}", status, ts, None, None, ts + dt.timedelta(days=5), ts + dt.timedelta(days=6)))
        for n, (prod, cents) in enumerate(lines, start=1):
            items.append((oid, n, f"p{prod}", "s1", None, Decimal(cents) / 100, Decimal("1.00")))
        for seq in seqs:
            payments.append((oid, seq, "boleto" if seq == 1 else "voucher", 1, Decimal("5.00")))
        reviews.append((f"r{i}", oid, 1 + i % 5, None, None, ts, ts))
    return make_raw(
        customers=[(f"c{k}", f"u{k % 4}", "01000", "city", STATES[k % 4]) for k in range(6)],
        products=[(f"p{k}", CATEGORIES[k % 4], 1, 1, 1, None, None, None, None) for k in range(6)],
        category_translation=[("cama_mesa_banho", "bed_bath_table"), ("beleza_saude", "health_beauty")],
        sellers=[("s1", "01000", "city", "SP")],
        shop_orders=shop_orders,
        order_items=items,
        order_payments=payments,
        order_reviews=reviews,
    )


@SETTINGS
@given(orders_strategy)
def test_shares_sum_to_one_and_calendar_has_no_gaps(make_raw, orders):
    star = Star(build(make_raw, orders))
    shares = [r["share"] for r in rp.category_share(star).collect() if r["share"] is not None]
    if shares:
        assert abs(sum(shares) - 1.0) < 1e-9
    for row in rp.revenue_contribution(star).groupBy("year").sum("contribution").collect():
        if row[1] is not None:
            assert abs(row[1] - 1.0) < 1e-9
    assert checks.calendar_coverage(star.dim_date).first()["is_gap_free"]


@SETTINGS
@given(orders_strategy)
def test_payments_after_sequence_one_and_reviews_never_change_the_fact_rows(make_raw, orders):
    raw = build(make_raw, orders)
    before = Star(raw).fact_order_items.count()
    more = raw.order_payments.unionByName(raw.order_payments.where("payment_sequential > 1"))
    more_reviews = raw.order_reviews.unionByName(raw.order_reviews)
    after = Star(raw.replace(order_payments=more, order_reviews=more_reviews)).fact_order_items.count()
    assert before == after


@SETTINGS
@given(orders_strategy, st.sampled_from(["bed_bath_table", "health_beauty", "esporte_lazer", "unknown"]))
def test_a_category_filter_never_changes_a_rank(make_raw, orders, category):
    star = Star(build(make_raw, orders))
    year = 2022
    full = {r["category"]: r["category_rank"] for r in rp.category_rank(star, year).collect()}
    filtered = rp.category_rank(star, year, ctx=FilterContext.of(category=[category])).collect()
    assert all(full[r["category"]] == r["category_rank"] for r in filtered)


@SETTINGS
@given(orders_strategy)
def test_repartitioning_the_input_never_changes_a_result(make_raw, orders):
    raw = build(make_raw, orders)
    spread = RawTables(**{name: df.repartition(7) for name, df in raw.items()})
    for report in (rp.revenue_growth, rp.late_rate_by_state, rp.top_categories, rp.segment_summary):
        assert sorted(map(repr, report(Star(raw)).collect())) == sorted(map(repr, report(Star(spread)).collect()))


def test_january_sees_december_under_a_year_slicer(make_raw):
    orders = [(0, "delivered", 20, [(0, 1000)], [1]), (1, "delivered", 45, [(1, 3000)], [1])]
    star = Star(build(make_raw, orders))  # purchases on 2021-12-10 and 2022-01-04
    rows = rp.revenue_growth(star, FilterContext.of(year=[2022])).collect()
    january = [r for r in rows if (r["year"], r["month"]) == (2022, 1)]
    assert len(january) == 1 and january[0]["revenue_lm"] == Decimal("10.00")
    assert all(r["year"] == 2022 for r in rows)


@SETTINGS
@given(orders_strategy, st.sampled_from([(2021, 4), (2022, 1), (2022, 2), (2022, 4), (2023, 1)]))
def test_a_quarter_slicer_only_selects_months_of_the_growth_table(make_raw, orders, period):
    star = Star(build(make_raw, orders))
    year, quarter = period
    months = {3 * (quarter - 1) + k for k in (1, 2, 3)}
    whole = [r for r in rp.category_growth(star).collect() if r["year"] == year and r["month"] in months]
    sliced = rp.category_growth_in_period(star, year, quarter).collect()
    assert sorted(map(repr, sliced)) == sorted(map(repr, whole))
