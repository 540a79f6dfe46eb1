"""Loading, CSV parsing, versioned replacement and the stored star.

Every table here is made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketstar.operators import load, refresh
from marketstar.operators.star import STAR_TABLES, Star
from marketstar.schemas import RAW_SCHEMAS, RAW_TABLES
from marketstar.sources import store
from marketstar.sources.raw import RawTables, read_raw_csv, read_raw_tables

T0 = dt.datetime(2022, 5, 3, 10, 0, 0)


def clean_raw(make_raw) -> RawTables:
    return make_raw(
        customers=[("c1", "u1", "01000", "sao paulo", "SP"), ("c2", "u2", "20000", "rio de janeiro", "RJ")],
        sellers=[("s1", "01000", "sao paulo", "SP")],
        products=[("p1", "beleza_saude", 10, 100, 1, Decimal("1.0000"), None, None, None)],
        category_translation=[("beleza_saude", "health_beauty")],
        geolocation=[("01000", Decimal("-23.5"), Decimal("-46.6"), "sao paulo", "SP")] * 2,
        shop_orders=[("o1", "c1", "delivered", T0, T0, T0, T0 + dt.timedelta(days=3), T0 + dt.timedelta(days=5)),
                     ("o2", "c2", "canceled", T0, None, None, None, T0)],
        order_items=[("o1", 1, "p1", "s1", T0, Decimal("10.00"), Decimal("2.00"))],
        order_payments=[("o1", 1, "boleto", 1, Decimal("12.00"))],
        order_reviews=[("r1", "o1", 5, "", None, T0, T0)],
    )


def write_tables(raw: RawTables, folder: str) -> None:
    for name, df in raw.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_load_stores_passing_tables_and_keeps_the_old_copy_of_failing_ones(spark, make_raw, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "store")
    raw = clean_raw(make_raw)
    write_tables(raw, source)
    first = {r["table_name"]: r for r in load.load_raw_tables(spark, source, store_root=root).collect()}
    assert sorted(first) == sorted(RAW_TABLES) and all(r["loaded"] for r in first.values())
    assert first["geolocation"]["row_count"] == 2
    items_v1 = store.current_version(spark, root, "order_items")

    # A repeated line key and an orphan product fail order_items; the rest reloads.
    bad_items = make_raw(order_items=[("o1", 1, "p1", "s1", T0, Decimal("10.00"), Decimal("2.00"))] * 2
                         + [("o1", 2, "p9", "s1", T0, Decimal("1.00"), Decimal("0.00"))]).order_items
    bad_items.coalesce(1).write.mode("overwrite").parquet(f"{source}/order_items.parquet")
    second = {r["table_name"]: r for r in load.load_raw_tables(spark, source, store_root=root).collect()}
    assert (second["order_items"]["duplicate_keys"], second["order_items"]["orphan_rows"]) == (1, 1)
    assert second["order_items"]["loaded"] is False
    assert store.current_version(spark, root, "order_items") == items_v1
    assert second["customers"]["loaded"] is True

    # A value that does not fit its declared type fails only its own table.
    spark.createDataFrame([("o1", "one", "boleto", 1, "12.00")],
                          "order_id string, payment_sequential string, payment_type string, "
                          "payment_installments int, payment_value string") \
        .coalesce(1).write.mode("overwrite").parquet(f"{source}/order_payments.parquet")
    third = {r["table_name"]: r for r in load.load_raw_tables(spark, source, store_root=root).collect()}
    assert third["order_payments"]["loaded"] is False and third["order_payments"]["row_count"] is None
    assert third["shop_orders"]["loaded"] is True
    stored = load.read_loaded_tables(spark, root)
    assert stored["order_payments"].count() == 1 and stored["order_items"].count() == 1


def test_csv_keeps_free_text_intact(spark, tmp_path):
    # Made-up review texts with commas, doubled quotes, line breaks, accents, emoji and a trailing backslash.
    texts = ['good, fast', 'said "ok"\nthen left', '', None, 'ação 😀', 'ends with \\']
    lines = ["review_id,order_id,review_score,review_comment_title,review_comment_message,"
             "review_creation_date,review_answer_timestamp"]

    def field(value):
        if value is None:
            return ""
        return '"' + value.replace('"', '""') + '"'

    for i, text in enumerate(texts):
        lines.append(f"r{i},o{i},5,{field(text)},{field(text)},2022-05-03 00:00:00,2022-05-04 10:11:12")
    path = tmp_path / "order_reviews.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = sorted(read_raw_csv(spark, str(path), "order_reviews").collect(), key=lambda r: r["review_id"])
    assert [r["review_comment_message"] for r in rows] == texts
    assert rows[0]["review_answer_timestamp"] == dt.datetime(2022, 5, 4, 10, 11, 12)


def test_malformed_csv_value_fails_the_read(spark, tmp_path):
    path = tmp_path / "order_items.csv"
    path.write_text("order_id,order_item_id,product_id,seller_id,shipping_limit_date,price,freight_value\n"
                    "o1,one,p1,s1,2022-05-03 00:00:00,10.00,1.00\n", encoding="utf-8")
    df = read_raw_csv(spark, str(path), "order_items")
    try:
        df.collect()
    except Exception as error:
        assert "MALFORMED" in str(error).upper() or "FAILFAST" in str(error).upper()
    else:
        raise AssertionError("a malformed value was accepted")


def test_refresh_stores_the_whole_star_and_publishes_views(spark, make_raw, tmp_path):
    root = str(tmp_path / "star")
    star = Star(clean_raw(make_raw))
    first = refresh.refresh_star(star, root)
    assert {r["view_name"] for r in first.row_counts} == set(STAR_TABLES)
    assert spark.sql("SELECT COUNT(*) FROM fact_order_items").first()[0] == 1
    assert spark.sql("SELECT customer_segment FROM dim_customer WHERE customer_id = 'c1'").first()[0] == "Top 20%"
    before = sorted(map(tuple, first.fact.collect()))
    second = refresh.refresh_star(star, root)
    assert second.location != first.location
    assert sorted(map(tuple, refresh.load_stored_star(spark, root).fact_order_items.collect())) == before
    assert first.calendar_coverage[0]["is_gap_free"]


def test_raw_tables_read_with_declared_schemas(spark, data_root):
    raw = read_raw_tables(spark, f"{data_root}/sf0.001")
    for name, df in raw.items():
        assert df.schema == RAW_SCHEMAS[name]


def test_a_failed_table_in_a_set_leaves_the_previous_set_current(spark, tmp_path):
    root = str(tmp_path / "sets")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    first = store.replace_tables({"left": good, "right": good}, root, "pair")
    # The division raises at run time under ANSI mode, so one of the concurrent writes fails.
    broken = good.select("k", (F.col("k") / F.lit(0)).alias("v"))
    with pytest.raises(Exception):
        store.replace_tables({"left": good, "right": broken}, root, "pair")
    assert store.current_version(spark, root, "pair") == first
    assert sorted(store.read_tables(spark, root, "pair", ("left", "right"))["right"].collect()) == sorted(good.collect())


def test_a_stop_while_committing_keeps_the_previous_copy(spark, tmp_path):
    root = str(tmp_path / "log")
    old, new = (spark.createDataFrame([(k,)], "k int") for k in (1, 2))
    store.make_current(spark, root, "numbers", store.write_version(old, root, "numbers"))
    version = store.write_version(new, root, "numbers")  # a stop here leaves the old copy
    assert store.read_table(spark, root, "numbers").collect() == old.collect()
    (tmp_path / "log" / "numbers" / "_log" / "000000000002.json").write_text('{"vers')  # a commit cut short
    assert store.read_table(spark, root, "numbers").collect() == old.collect()
    store.make_current(spark, root, "numbers", version)
    assert store.read_table(spark, root, "numbers").collect() == new.collect()
    assert store.last_commit(spark, root, "numbers").number == 3


def test_a_commit_derived_from_an_old_state_is_refused(spark, tmp_path):
    root = f"file://{tmp_path}/log"
    store.commit(spark, root, "shared", {"by": "first"})
    seen = store.last_commit(spark, root, "shared")
    store.commit(spark, root, "shared", {"by": "another run"}, seen)
    with pytest.raises(store.CommitConflict):
        store.commit(spark, root, "shared", {"by": "late"}, seen)
    assert store.last_commit(spark, root, "shared").content == {"by": "another run"}


def test_a_damaged_parent_fails_alone(spark, make_raw, tmp_path):
    source, root = str(tmp_path / "source"), str(tmp_path / "store")
    write_tables(clean_raw(make_raw), source)
    load.load_raw_tables(spark, source, store_root=root)
    spark.createDataFrame([(7, "c1")], "order_id int, customer_id string").coalesce(1).write.mode("overwrite").parquet(
        f"{source}/shop_orders.parquet"
    )
    report = {r["table_name"]: r for r in load.load_raw_tables(spark, source, store_root=root).collect()}
    assert len(report) == 9 and [name for name, r in report.items() if not r["loaded"]] == ["shop_orders"]
    assert load.read_loaded_tables(spark, root)["shop_orders"].count() == 2
    # Without any stored copy, the lines have no order to belong to.
    report = {r["table_name"]: r for r in load.load_raw_tables(spark, source, store_root=f"{root}-new").collect()}
    assert report["order_items"]["orphan_rows"] == 1 and not report["order_items"]["loaded"]
    assert report["customers"]["loaded"]
