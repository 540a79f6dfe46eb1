"""The live figures resume after a stop without losing or double counting rows.

Orders and lines are made up; lines may arrive before their order.
"""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from compare import diff
from marketstar.streaming import live_kpis

ORDERS = pa.schema([
    ("order_id", pa.string()), ("customer_id", pa.string()), ("order_status", pa.string()),
    ("order_purchase_timestamp", pa.timestamp("us")), ("order_approved_at", pa.timestamp("us")),
    ("order_delivered_carrier_date", pa.timestamp("us")), ("order_delivered_customer_date", pa.timestamp("us")),
    ("order_estimated_delivery_date", pa.timestamp("us")),
])
ITEMS = pa.schema([
    ("order_id", pa.string()), ("order_item_id", pa.int32()), ("product_id", pa.string()), ("seller_id", pa.string()),
    ("shipping_limit_date", pa.timestamp("us")), ("price", pa.decimal128(10, 2)), ("freight_value", pa.decimal128(10, 2)),
])


def orders_file(folder, name, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in ORDERS]
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(ORDERS, cols)}, schema=ORDERS)
    pq.write_table(table, os.path.join(folder, name))


def items_file(folder, name, rows):
    cols = list(zip(*rows))
    table = pa.table({f.name: pa.array(list(c), f.type) for f, c in zip(ITEMS, cols)}, schema=ITEMS)
    pq.write_table(table, os.path.join(folder, name))


def order(oid, status, day):
    ts = dt.datetime(2022, 1, 1) + dt.timedelta(days=day)
    return (oid, "c", status, ts, None, None, None, None)


def line(oid, n, price):
    return (oid, n, "p", "s", None, Decimal(price), Decimal("0.00"))


def figures(spark, root):
    return live_kpis.read_live_figures(spark, root).collect()


def expected(spark, orders_dir, items_dir):
    orders = spark.read.parquet(orders_dir)
    items = spark.read.parquet(items_dir)
    orders.createOrReplaceTempView("shop_orders")
    items.createOrReplaceTempView("order_items")
    return spark.sql("""
        WITH lines AS (
            SELECT i.order_id, i.price, CAST(o.order_purchase_timestamp AS DATE) AS full_date
            FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'),
        cutoff AS (SELECT trunc(MAX(CAST(order_purchase_timestamp AS DATE)), 'month') AS m FROM shop_orders),
        totals AS (
            SELECT SUM(price) AS rev, COUNT(DISTINCT order_id) AS orders,
                   SUM(CASE WHEN full_date < (SELECT m FROM cutoff) THEN price END) AS lm FROM lines)
        SELECT CAST(rev AS DECIMAL(20,2)), CAST(orders AS BIGINT), try_divide(CAST(rev AS DOUBLE), orders),
               try_divide(CAST(rev AS DOUBLE) - CAST(lm AS DOUBLE), CAST(lm AS DOUBLE)) FROM totals
    """).collect()


def run(spark, orders_dir, items_dir, root):
    live_kpis.run_live_kpis(spark, orders_dir, items_dir, root, files_per_trigger=1).awaitTermination()


def test_resume_after_stop_and_replayed_batch(spark, tmp_path):
    orders_dir, items_dir, root = (str(tmp_path / n) for n in ("orders", "items", "state"))
    os.makedirs(orders_dir)
    os.makedirs(items_dir)
    # Lines of o1 and o3 arrive before their orders; o2 is canceled; o4 is delivered in a later month.
    items_file(items_dir, "a.parquet", [line("o1", 1, "10.00"), line("o1", 1, "10.00"), line("o3", 1, "5.50")])
    orders_file(orders_dir, "a.parquet", [order("o2", "canceled", 3)])
    run(spark, orders_dir, items_dir, root)
    first = figures(spark, root)[0]
    assert first["total_revenue"] is None and first["total_orders"] == 0

    orders_file(orders_dir, "b.parquet", [order("o1", "delivered", 1), order("o3", "Delivered", 2)])
    items_file(items_dir, "b.parquet", [line("o2", 1, "99.00"), line("o4", 1, "7.25")])
    orders_file(orders_dir, "c.parquet", [order("o4", "delivered", 40), order("o5", "shipped", 70)])
    items_file(items_dir, "c.parquet", [line("o1", 2, "1.00")])
    run(spark, orders_dir, items_dir, root)
    want = expected(spark, orders_dir, items_dir)
    assert not diff(figures(spark, root), want)
    row = figures(spark, root)[0]
    assert (row["total_revenue"], row["total_orders"]) == (Decimal("28.25"), 2)

    # Losing the record that the last batch finished replays it; its output replaces itself.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run(spark, orders_dir, items_dir, root)
    assert not diff(figures(spark, root), want)


def test_a_file_older_than_the_newest_still_counts(spark, tmp_path):
    orders_dir, items_dir, root = (str(tmp_path / n) for n in ("orders", "items", "state"))
    os.makedirs(orders_dir)
    os.makedirs(items_dir)
    orders_file(orders_dir, "a.parquet", [order("o1", "delivered", 1)])
    items_file(items_dir, "a.parquet", [line("o1", 1, "10.00")])
    run(spark, orders_dir, items_dir, root)
    items_file(items_dir, "late.parquet", [line("o1", 2, "5.00")])
    ten_days_ago = dt.datetime.now().timestamp() - 10 * 86400
    os.utime(os.path.join(items_dir, "late.parquet"), (ten_days_ago, ten_days_ago))
    run(spark, orders_dir, items_dir, root)
    assert figures(spark, root)[0]["total_revenue"] == Decimal("15.00")
