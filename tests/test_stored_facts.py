"""Loads that survive bad rows, and a stored fact that follows its tables; all rows are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from marketstar.operators import clean
from marketstar.operators.incremental import read_fact, refresh_fact
from marketstar.operators.star import FACT_COLUMNS, Star
from marketstar.sources import store

JAN, FEB, MAR = (dt.datetime(2022, m, 10, 12) for m in (1, 2, 3))


def order(oid, when, status="delivered", customer="c1"):
    return (oid, customer, status, when, None, None, when, when)


def item(oid, n, price="10.00", product="p1", seller="s1"):
    return (oid, n, product, seller, None, Decimal(price), Decimal("1.00"))


def pay(oid, seq=1, kind="boleto"):
    return (oid, seq, kind, 1, Decimal("11.00"))


def review(rid, oid, score):
    return (rid, oid, score, None, None, JAN, JAN)


BEFORE = {
    "shop_orders": [order("jan", JAN), order("feb", FEB), order("sent", FEB, "shipped"), order("none", None)],
    "order_items": [item("jan", 1), item("feb", 1), item("feb", 1), item("feb", 2), item("sent", 1), item("none", 1)],
    "order_payments": [pay("jan"), pay("feb"), pay("none")],
    "order_reviews": [review("r1", "jan", 5)],
}


def part_files(root):
    found = {}
    for folder, _, files in os.walk(root):
        if "/parts/" in folder:
            found |= {os.path.join(folder, f): os.stat(os.path.join(folder, f)).st_mtime_ns for f in files if f.endswith(".parquet")}
    return found


def test_a_refresh_rewrites_only_the_months_that_changed(spark, make_raw, tmp_path):
    root = str(tmp_path / "fact")
    first = refresh_fact(spark, make_raw(**BEFORE), root)
    assert first.count() == 5 and {r.change for r in first.collect()} == {"added"}
    before = store.last_commit(spark, root, "fact_by_month").content["parts"]
    assert set(before) == {"2022-01", "2022-02", "undated"}

    after = dict(BEFORE)
    after["shop_orders"] = [order("jan", JAN), order("feb", FEB), order("sent", FEB), order("none", None), order("new", MAR)]
    after["order_items"] = [*BEFORE["order_items"][:-3], item("feb", 2, "12.00"), item("sent", 1), item("none", 1), item("new", 1)]
    raw = make_raw(**after)
    files = part_files(root)
    rows = refresh_fact(spark, raw, root)
    assert {(r.order_id, r.order_item_id): r.change for r in rows.collect()} == {
        ("jan", 1): "kept", ("feb", 1): "kept", ("feb", 2): "changed", ("sent", 1): "added", ("none", 1): "kept", ("new", 1): "added",
    }
    expected = Star(raw).fact_order_items
    assert sorted(map(str, rows.select(*FACT_COLUMNS).collect())) == sorted(map(str, expected.collect()))
    parts = store.last_commit(spark, root, "fact_by_month").content["parts"]
    assert {month for month, path in parts.items() if before.get(month) != path} == {"2022-02", "2022-03"}
    assert files.items() <= part_files(root).items()

    again = refresh_fact(spark, raw, root)
    assert {r.change for r in again.collect()} == {"kept"} and again.count() == 7
    assert store.last_commit(spark, root, "fact_by_month").content["parts"] == parts


def test_a_late_review_or_a_withdrawn_order_changes_the_fact(spark, make_raw, tmp_path):
    root = str(tmp_path / "fact")
    refresh_fact(spark, make_raw(**BEFORE), root)
    after = BEFORE | {"order_reviews": [*BEFORE["order_reviews"], review("r2", "jan", 1)]}
    after["shop_orders"] = [order("jan", JAN), order("feb", FEB, "canceled"), order("none", None)]
    rows = refresh_fact(spark, make_raw(**after), root).collect()
    assert {(r.order_id, r.avg_review_score, r.change) for r in rows} == {("jan", 3.0, "changed"), ("none", None, "kept")}


def test_a_stop_before_the_commit_leaves_the_old_fact(spark, make_raw, tmp_path, monkeypatch):
    root = str(tmp_path / "fact")
    refresh_fact(spark, make_raw(**BEFORE), root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(store, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh_fact(spark, make_raw(shop_orders=[order("jan", JAN)], order_items=[item("jan", 1)]), root)
    assert read_fact(spark, root).count() == 5


def test_an_empty_fact_can_be_stored_and_filled(spark, make_raw, tmp_path):
    root = str(tmp_path / "fact")
    assert refresh_fact(spark, make_raw(), root).count() == 0
    assert {r.change for r in refresh_fact(spark, make_raw(**BEFORE), root).collect()} == {"added"}


def test_cleaning_cascades_and_names_every_reason(spark, make_raw, tmp_path):
    root = str(tmp_path / "clean")
    long_state = ("c3", "u3", "01000", "city", "TOOLONG")
    raw = make_raw(
        customers=[("c1", "u1", "01000", "city", "SP")] * 2 + [("c2", "u2", None, "a", "SP"), ("c2", "u2", None, "b", "SP"), long_state],
        sellers=[("s1", "01000", "city", "SP")],
        products=[("p1", None, None, None, None, None, None, None, None)],
        geolocation=[("01000", Decimal(1), Decimal(2), "city", "SP")] * 2,
        shop_orders=[order("ok", JAN), order("orphan", JAN, customer="c2"), order("long", JAN, customer="c3"), order("free", JAN, customer=None)],
        order_items=[item("ok", 1), item("ok", 1), item("ok", 2, seller="s9", product="p9"), item("orphan", 1), item("free", 1, product=None)],
        order_payments=[pay("ok"), pay("ok", kind="voucher"), pay("ok", None)],
        order_reviews=[review("r1", "long", 5), review("r1", "ok", 5)],
    )
    report = {r.table_name: tuple(r)[1:] for r in clean.clean_load(spark, raw, root).collect()}
    assert report == {
        "customers": (5, 1, 3, 1), "sellers": (1, 0, 0, 1), "products": (1, 0, 0, 1), "category_translation": (0, 0, 0, 0),
        "geolocation": (2, 0, 0, 2), "shop_orders": (4, 0, 2, 2), "order_items": (5, 1, 2, 2), "order_payments": (3, 0, 3, 0),
        "order_reviews": (2, 0, 1, 1),
    }
    aside = {(r.order_id, r.order_item_id): set(r.reasons) for r in clean.read_quarantine(spark, "order_items", root).collect()}
    assert aside == {("ok", 2): {"seller_id is not in sellers", "product_id is not in products"}, ("orphan", 1): {"order_id is not in shop_orders"}}
    payments = {r.payment_type + str(r.payment_sequential): r.reasons for r in clean.read_quarantine(spark, "order_payments", root).collect()}
    assert payments["boletoNone"] == ["payment_sequential is null"]
    assert payments["voucher1"] == payments["boleto1"] == ["order_id, payment_sequential is not unique"]
    good = clean.read_clean(spark, root)
    assert good.order_items.schema == raw.order_items.schema
    again = clean.clean_load(spark, good, root).collect()
    assert all(r.copies_dropped == r.quarantined == 0 and r.stored == report[r.table_name][3] for r in again)
    assert clean.read_quarantine(spark, "order_items", root).count() == 0


def test_good_rows_are_not_moved_to_look_up_their_parents(make_raw):
    raw = make_raw(shop_orders=[order("a", JAN), order("b", JAN, customer="c2")], customers=[("c1", "u1", "01000", "city", "SP")])
    rows = clean.with_reasons(raw.shop_orders, "shop_orders", {"customers": raw.customers})
    assert "hashpartitioning(customer_id" not in rows._jdf.queryExecution().toString()
    assert {r.order_id: r.reasons for r in rows.collect()} == {"a": [], "b": ["customer_id is not in customers"]}
