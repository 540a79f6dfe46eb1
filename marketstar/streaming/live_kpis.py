"""Live executive figures over streams of orders and order lines.

Orders and lines arrive as two streams, in any relative order: a line may
come long before or after its order. The matching is two stream-stream
inner joins on ``order_id``, whose buffered rows live in the JVM state store
(RocksDB when the session has not chosen a provider), partitioned by order
id, so a line meets its delivered order whichever arrives first:

- delivered orders joined with every line give each fact line exactly once,
  with its purchase month (revenue and line count);
- delivered orders joined with the first line of each order (a streaming
  de-duplication on ``order_id``) give each order with lines exactly once
  (the distinct order count);
- every order of any status contributes its purchase date (the latest
  purchase date sets the shifted calendar).

The three are unioned into one delta stream. Each micro-batch folds its
deltas by month (a few rows) and writes them to ``deltas/batch_id=<n>``,
replacing that folder. After a stop, the batch that was in flight is replayed
with the same data and the same id, so it replaces its own output: nothing is
lost or counted twice. The figures are one small aggregate over the deltas.
No row-at-a-time Python runs anywhere in the stream.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions.measures import ratio
from marketstar.operators.star import DELIVERED
from marketstar.schemas import RAW_SCHEMAS
from marketstar.sources import store
from marketstar.sources.raw import table_path

DELTA_SCHEMA = "month date, revenue_cents bigint, orders bigint, lines bigint, latest_purchase date"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _delta(month: Column, cents: Column, orders: int, lines: int, latest: Column) -> list[Column]:
    return [
        month.alias("month"),
        cents.cast("bigint").alias("revenue_cents"),
        F.lit(orders).cast("bigint").alias("orders"),
        F.lit(lines).cast("bigint").alias("lines"),
        latest.cast("date").alias("latest_purchase"),
    ]


def order_deltas(orders: DataFrame, items: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Revenue, order and latest-purchase deltas from an order stream and a line stream.

    Prices become whole cents so that every sum stays exact.
    """
    delivered = orders.where(F.col("order_status") == F.lit(status)).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")
    )
    lines = items.select("order_id", (F.col("price") * 100).cast("bigint").alias("cents"))
    no_date = F.lit(None).cast("date")
    revenue = delivered.join(lines, "order_id").select(*_delta(F.col("month"), F.col("cents"), 0, 1, no_date))
    first_lines = lines.select("order_id").dropDuplicates(["order_id"])
    counted = delivered.join(first_lines, "order_id").select(*_delta(F.col("month"), F.lit(0), 1, 0, no_date))
    latest = orders.select(*_delta(no_date, F.lit(0), 0, 0, F.to_date("order_purchase_timestamp")))
    return revenue.unionByName(counted).unionByName(latest)


def fold_deltas(deltas: DataFrame) -> DataFrame:
    """Deltas summed per purchase month; the latest purchase date rides on every row."""
    return deltas.groupBy("month").agg(
        F.sum("revenue_cents").alias("revenue_cents"),
        F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines"),
        F.max("latest_purchase").alias("latest_purchase"),
    )


def live_figures(folded: DataFrame) -> DataFrame:
    """The four executive figures from folded deltas (one row, also when empty)."""
    last_month = folded.select(F.trunc(F.max("latest_purchase"), "month")).scalar()
    cents = F.col("revenue_cents").cast("decimal(38,0)")
    has_lines = F.col("lines") > 0
    totals = folded.agg(
        F.sum(F.when(has_lines, cents)).alias("_cents"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.sum(F.when(has_lines & (F.col("month") < last_month), cents)).alias("_lm_cents"),
    )
    revenue = (F.col("_cents") / 100).cast("decimal(20,2)")
    lm = (F.col("_lm_cents") / 100).cast("decimal(20,2)")
    return totals.select(
        revenue.alias("total_revenue"),
        "total_orders",
        ratio(revenue, F.col("total_orders")).alias("aov"),
        ratio(revenue - lm, lm).alias("growth"),
    )


#: By default the file source ignores files a week older than the newest; late ones must count here.
NO_AGE_LIMIT = "36500d"


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        fold_deltas(batch).coalesce(1).write.mode("overwrite").parquet(f"{root}/deltas/batch_id={batch_id}")

    return write


def stream_root(spark: SparkSession, tables_dir: str) -> str:
    """A stable folder per source, so a restart finds its checkpoint and deltas."""
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return store.default_store_root(spark, f"live_kpi/{digest}")


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are; a single file
    as a one-name glob (``dir/{name}``), since the source watches folders."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def run_live_kpis(
    spark: SparkSession,
    orders_path: str,
    items_path: str,
    root: str,
    *,
    files_per_trigger: int = 1000,
    available_now: bool = True,
    status: str = DELIVERED,
):
    """Start (or resume) the stream; with ``available_now`` it stops when caught up."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    orders = (
        spark.readStream.schema(RAW_SCHEMAS["shop_orders"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NO_AGE_LIMIT)
        .parquet(stream_path(spark, orders_path))
    )
    items = (
        spark.readStream.schema(RAW_SCHEMAS["order_items"])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", NO_AGE_LIMIT)
        .parquet(stream_path(spark, items_path))
    )
    writer = (
        order_deltas(orders, items, status)
        .writeStream.foreachBatch(_batch_writer(root))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_live_figures(spark: SparkSession, root: str) -> DataFrame:
    return live_figures(spark.read.schema(f"{DELTA_SCHEMA}, batch_id bigint").parquet(f"{root}/deltas"))


def live_kpi_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch the stream up with everything under ``tables_dir`` and return the figures."""
    root = stream_root(spark, tables_dir)
    query = run_live_kpis(
        spark, table_path(tables_dir, "shop_orders"), table_path(tables_dir, "order_items"), root
    )
    query.awaitTermination()
    return read_live_figures(spark, root)
