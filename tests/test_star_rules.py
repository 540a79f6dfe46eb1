"""Semantic rules of the star and its measures, on small hand-built tables.

All ids, names and amounts below are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketstar.operators import checks
from marketstar.operators.quantile import exact_quantile
from marketstar.operators.star import Star
from marketstar.plans import reports as rp
from marketstar.plans.context import EMPTY, SP_ROLE, FilterContext, apply_context, restrict

T0 = dt.datetime(2022, 1, 10, 12, 0, 0)


def order(oid, cust, status="delivered", purchase=T0, delivered=None, estimated=None):
    return (oid, cust, status, purchase, None, None, delivered, estimated)


def item(oid, n, pid="p1", price="10.00", seller="s1"):
    return (oid, n, pid, seller, None, Decimal(price), Decimal("1.00"))


def pay(oid, seq=1, kind="credit_card", value="10.00"):
    return (oid, seq, kind, 1, Decimal(value))


def customer(cid, state="SP", person=None):
    return (cid, person or f"u-{cid}", "01000", "city", state)


def product(pid, category="cama_mesa_banho"):
    return (pid, category, 10, 100, 1, None, None, None, None)


TRANSLATION = [("cama_mesa_banho", "bed_bath_table"), ("beleza_saude", "health_beauty")]


def test_delay_truncates_toward_zero_and_late_is_any_positive_gap(make_raw):
    est = dt.datetime(2022, 2, 1, 0, 0, 0)
    raw = make_raw(
        shop_orders=[
            order("a", "c", delivered=est - dt.timedelta(hours=36), estimated=est),
            order("b", "c", delivered=est - dt.timedelta(hours=5), estimated=est),
            order("c", "c", delivered=est + dt.timedelta(hours=5), estimated=est),
            order("d", "c", delivered=est + dt.timedelta(hours=47), estimated=est),
            order("e", "c", delivered=est + dt.timedelta(seconds=1), estimated=est),
            order("f", "c", delivered=None, estimated=est),
            order("g", "c", status="Delivered", delivered=est, estimated=est),
        ]
    )
    rows = {r["order_id"]: r for r in Star(raw).dim_delivery.collect()}
    assert {k: rows[k]["delay_days"] for k in "abcdef"} == {"a": -1, "b": 0, "c": 0, "d": 1, "e": 0, "f": None}
    assert {k: rows[k]["is_late"] for k in "abcdef"} == {
        "a": False, "b": False, "c": True, "d": True, "e": True, "f": False,
    }
    assert "g" not in rows


def test_primary_payment_is_sequence_one_and_repeats_multiply_lines(make_raw):
    raw = make_raw(
        shop_orders=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1")],
        order_items=[item("o1", 1), item("o1", 2), item("o2", 1), item("o3", 1)],
        order_payments=[
            pay("o1", 1, "boleto"), pay("o1", 1, "boleto"),  # a re-sent sequence-1 row
            pay("o2", 2, "voucher"), pay("o2", 3, "voucher"),  # no sequence 1
            pay("o3", 1, "credit_card", "4.00"), pay("o3", 2, "voucher", "6.00"),
        ],
    )
    star = Star(raw)
    fact = star.fact_order_items.collect()
    assert len(fact) == 6  # two lines of o1, each paired with both sequence-1 rows
    by_order = {}
    for r in fact:
        by_order.setdefault(r["order_id"], []).append(r)
    assert len(by_order["o1"]) == 4
    assert [r["primary_payment_type"] for r in by_order["o2"]] == [None]
    assert by_order["o3"][0]["total_payment_value"] == Decimal("10.00")
    grain = checks.check_fact_grain(star).first()
    assert (grain["fact_rows"], grain["expected_rows"], grain["distinct_keys"], grain["has_fan_out"]) == (6, 4, 4, True)


def test_segment_threshold_is_exact_and_ties_are_top(make_raw):
    amounts = ["10.00", "20.00", "30.00", "40.00", "100.00"]
    orders = [order(f"o{i}", f"c{i}") for i in range(5)] + [order("o5", "c5")]
    items = [item(f"o{i}", 1, price=a) for i, a in enumerate(amounts)] + [item("o5", 1, price="52.00")]
    raw = make_raw(
        customers=[customer(f"c{i}") for i in range(7)],
        shop_orders=orders[:5],
        order_items=items[:5],
    )
    star = Star(raw)
    assert star.segment_threshold.value == Fraction(52)
    labels = {r["customer_id"]: r["customer_segment"] for r in star.dim_customer.collect()}
    assert labels == {"c0": "Others", "c1": "Others", "c2": "Others", "c3": "Others", "c4": "Top 20%",
                      "c5": "Others", "c6": "Others"}
    # With a sixth buyer at 52 the position 0.8 x 5 = 4 lands exactly on 52, which is in the top group.
    raw = make_raw(customers=[customer(f"c{i}") for i in range(7)], shop_orders=orders, order_items=items)
    star = Star(raw)
    assert star.segment_threshold.value == Fraction(52)
    labels = {r["customer_id"]: r["customer_segment"] for r in star.dim_customer.collect()}
    assert sorted(k for k, v in labels.items() if v == "Top 20%") == ["c4", "c5"]


def test_no_buyers_means_no_threshold_and_everyone_others(make_raw):
    raw = make_raw(customers=[customer("c1")], shop_orders=[order("o1", "c1", status="canceled")],
                   order_items=[item("o1", 1)])
    star = Star(raw)
    assert star.segment_threshold.value is None
    assert [r["customer_segment"] for r in star.dim_customer.collect()] == ["Others"]


@pytest.mark.parametrize("ties", [False, True])
def test_exact_quantile_narrowing_matches_sorting(spark, ties):
    import random

    rng = random.Random(7)
    values = [Decimal(rng.randint(0, 10**7)) / 100 for _ in range(20_000)]
    if ties:
        values += [Decimal("1234.56")] * 10_000  # a hot value holding a third of the rows
    df = spark.createDataFrame([(v,) for v in values], "v decimal(20,2)").repartition(8)
    for p in (Fraction(4, 5), Fraction(1, 2), Fraction(0), Fraction(1)):
        got = exact_quantile(df, "v", p, buckets=16, final_rows=500).value
        ordered = sorted(values)
        h = p * (len(ordered) - 1)
        lo, hi = int(h), -(-h.numerator // h.denominator)
        expected = Fraction(ordered[lo]) + (h - lo) * (Fraction(ordered[hi]) - Fraction(ordered[lo]))
        assert got == expected


def test_month_shift_is_by_calendar_month(make_raw):
    jan, mar = dt.datetime(2022, 1, 15), dt.datetime(2022, 3, 15)
    raw = make_raw(
        shop_orders=[
            order("o1", "c1", purchase=jan), order("o2", "c1", purchase=mar),
            order("o3", "c1", status="canceled", purchase=dt.datetime(2022, 4, 2)),
        ],
        order_items=[item("o1", 1, price="100.00"), item("o2", 1, price="50.00")],
    )
    rows = {(r["year"], r["month"]): r for r in rp.revenue_growth(Star(raw)).collect()}
    assert sorted(rows) == [(2022, 1), (2022, 2), (2022, 3), (2022, 4)]
    assert rows[(2022, 2)]["total_revenue"] is None and rows[(2022, 2)]["growth"] == -1.0
    assert rows[(2022, 3)]["revenue_lm"] is None and rows[(2022, 3)]["growth"] is None
    assert rows[(2022, 4)]["revenue_lm"] == Decimal("50.00") and rows[(2022, 4)]["growth"] == -1.0
    # The last calendar month (April) has no delivered revenue, so growth over the shifted calendar is 0.
    assert rp.kpi_summary(Star(raw)).first()["growth"] == 0.0


def _category_star(make_raw):
    return Star(
        make_raw(
            customers=[customer("c1", "SP"), customer("c2", "RJ"), customer("c3", "sp")],
            products=[product("p1", "cama_mesa_banho"), product("p2", "beleza_saude"), product("p3", "Beleza_Saude"),
                      product("p4", None), product("p5", "sem_traducao")],
            category_translation=TRANSLATION + [("unused", "never_sold")],
            shop_orders=[order("o1", "c1"), order("o2", "c2"), order("o3", "c3"), order("o4", "c9")],
            order_items=[
                item("o1", 1, "p1", "30.00"), item("o2", 1, "p1", "30.00"), item("o2", 2, "p2", "50.00"),
                item("o3", 1, "p3", "5.00"), item("o4", 1, "p4", "1.00"), item("o4", 2, None, "2.00"),
                item("o4", 3, "p404", "3.00"),
            ],
        )
    )


def test_category_fallbacks_are_exact(make_raw):
    names = {r["product_id"]: r["product_category_name_english"] for r in _category_star(make_raw).dim_product.collect()}
    assert names == {"p1": "bed_bath_table", "p2": "health_beauty", "p3": "Beleza_Saude", "p4": "unknown",
                     "p5": "sem_traducao"}


def test_rank_ignores_the_category_filter(make_raw):
    star = _category_star(make_raw)
    full = {r["category"]: r["category_rank"] for r in rp.category_rank(star, 2022).collect()}
    assert full == {"bed_bath_table": 1, "health_beauty": 2, "Beleza_Saude": 3, "unknown": 4, "sem_traducao": 5}
    filtered = rp.category_rank(star, 2022, ctx=FilterContext.of(category=["Beleza_Saude"])).collect()
    assert [(r["category"], r["category_rank"]) for r in filtered] == [("Beleza_Saude", 3)]


def test_top_state_ties_go_to_the_greatest_name(make_raw):
    star = _category_star(make_raw)
    leaders = {r["category"]: (r["top_state"], r["state_revenue"]) for r in rp.top_state_by_category(star).collect()}
    assert leaders["bed_bath_table"] == ("SP", Decimal("30.00"))  # SP and RJ tie at 30; 'SP' > 'RJ'


def test_role_cannot_be_widened_by_dropping_filters(make_raw):
    star = _category_star(make_raw)
    seen = restrict(star, SP_ROLE)
    ctx = FilterContext.of(customer_state=["RJ", "SP"]).drop("customer_state")
    rows = apply_context(seen.fact_order_items, seen, ctx).collect()
    assert {r["order_id"] for r in rows} == {"o1"}  # 'sp' in lower case is not SP
    kpi = rp.role_kpi_summary(star, SP_ROLE).first()
    assert (kpi["total_revenue"], kpi["total_orders"]) == (Decimal("30.00"), 1)


def test_unknown_customers_and_products_form_null_groups(make_raw):
    star = _category_star(make_raw)
    states = {r["customer_state"]: r["total_revenue"] for r in rp.aov_by_state(star).collect()}
    assert states[None] == Decimal("6.00")
    shares = rp.category_share(star).collect()
    assert abs(sum(r["share"] for r in shares) - 1.0) < 1e-9
    assert {r["category"] for r in shares} >= {None, "unknown"}


def test_status_must_be_exactly_delivered(make_raw):
    raw = make_raw(
        shop_orders=[order("o1", "c1"), order("o2", "c1", status="Delivered"), order("o3", "c1", status="delivered "),
                     order("o4", "c1", status=None)],
        order_items=[item("o1", 1), item("o2", 1), item("o3", 1), item("o4", 1)],
    )
    assert [r["order_id"] for r in Star(raw).fact_order_items.collect()] == ["o1"]


def test_empty_tables_give_one_row_cards_and_empty_calendar(make_raw):
    star = Star(make_raw())
    kpi = rp.kpi_summary(star).collect()
    assert len(kpi) == 1 and kpi[0]["total_revenue"] is None and kpi[0]["total_orders"] is None
    assert star.dim_date.count() == 0
    cover = checks.calendar_coverage(star.dim_date).first()
    assert (cover["total_days"], cover["is_gap_free"]) == (0, True)
    totals = [r for r in rp.period_hierarchy(star).collect() if r["level"] == "total"]
    assert len(totals) == 1


def test_late_rate_counts_orders_once_and_blank_without_late(make_raw):
    est = dt.datetime(2022, 2, 1)
    raw = make_raw(
        customers=[customer("c1")],
        shop_orders=[order("o1", "c1", delivered=est + dt.timedelta(days=2), estimated=est),
                     order("o2", "c1", delivered=est, estimated=est), order("o3", "c1")],
        order_items=[item("o1", 1), item("o1", 2), item("o2", 1), item("o3", 1)],
    )
    row = rp.late_rate_by_state(Star(raw)).first()
    assert (row["total_orders"], row["late_orders"]) == (3, 1)
    assert abs(row["late_rate"] - 1 / 3) < 1e-12
    raw = make_raw(customers=[customer("c1")], shop_orders=[order("o2", "c1", delivered=est, estimated=est)],
                   order_items=[item("o2", 1)])
    assert rp.late_rate_vs_target(Star(raw)).first()["late_rate"] is None


def test_seller_late_rate_counts_an_order_once_per_shipping_state(make_raw):
    est = dt.datetime(2022, 2, 1)
    raw = make_raw(
        customers=[customer("c1", state="RJ")],
        sellers=[("s1", "01000", "city", "SP"), ("s2", "20000", "city", "MG"), ("s3", "01001", "city", "SP")],
        shop_orders=[order("o1", "c1", delivered=est + dt.timedelta(days=3), estimated=est),
                     order("o2", "c1", delivered=est, estimated=est), order("o3", "c1")],
        order_items=[item("o1", 1, seller="s1"), item("o1", 2, seller="s3"), item("o1", 3, seller="s2"),
                     item("o2", 1, seller="s1"), item("o3", 1, seller="s9")],
    )
    rows = {r["seller_state"]: r for r in rp.seller_late_rate_by_state(Star(raw)).collect()}
    assert {k: (v["total_orders"], v["late_orders"]) for k, v in rows.items()} == {
        "SP": (2, 1), "MG": (1, 1), None: (1, 0)
    }
    assert rows["MG"]["late_rate"] == 1.0 and rows[None]["late_rate"] is None


def test_quarter_slicer_keeps_december_as_januarys_last_month(make_raw):
    dec, jan = dt.datetime(2021, 12, 20), dt.datetime(2022, 1, 5)
    raw = make_raw(
        customers=[customer("c1")],
        products=[product("p1")],
        category_translation=TRANSLATION,
        shop_orders=[order("o1", "c1", purchase=dec), order("o2", "c1", purchase=jan)],
        order_items=[item("o1", 1, price="40.00"), item("o2", 1, price="50.00")],
    )
    rows = rp.category_growth_in_period(Star(raw), 2022, 1).collect()
    assert [(r["year"], r["month"]) for r in rows] == [(2022, 1)]
    row = rows[0]
    assert (row["category"], row["total_revenue"], row["revenue_lm"]) == ("bed_bath_table", Decimal("50.00"), Decimal("40.00"))
    assert abs(row["growth"] - 0.25) < 1e-12 and row["direction"] == "up"


def test_approx_threshold_rank_is_within_bound(spark, data_root):
    from marketstar import jobs

    folder = f"{data_root}/sf0.01"
    approx = jobs.approx_revenue_threshold(spark, folder).first()["revenue_threshold"]
    values = sorted(float(r["total_revenue"]) for r in jobs.customer_revenue(spark, folder).collect())
    n = len(values)
    below = sum(v < approx for v in values)
    at_or_below = sum(v <= approx for v in values)
    assert approx in values
    assert below >= 0.8 * (n - 1) - 0.001 * n
    assert at_or_below <= 0.8 * (n - 1) + 0.001 * n + 1
