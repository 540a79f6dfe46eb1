"""Keep a stored fact up to date without rebuilding it.

The fact is stored in parts, one per purchase month, next to a table with a
mark per order: a digest of all that the order adds to the fact. A refresh
computes the marks of the given raw tables (one narrow grouping by order), and
compares them with the stored ones. Only orders whose mark differs pass through
the fact's joins, and only the months that they leave or enter are rewritten.

A commit names the folder of every part, so readers see the old fact or the new
one, and the files of untouched months stay in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketstar.operators.star import DELIVERED, FACT_COLUMNS, fact_order_items
from marketstar.sources import store
from marketstar.sources.raw import RawTables

NAME = "fact_by_month"
UNDATED = "undated"
#: The state of a row after the refresh that last wrote it.
ADDED, CHANGED, KEPT = "added", "changed", "kept"


def _month() -> Column:
    return F.coalesce(F.date_format("full_date", "yyyy-MM"), F.lit(UNDATED))


def order_marks(raw: RawTables, status: str = DELIVERED) -> DataFrame:
    """order_id, mark: a digest of the order, its lines, payments and reviews, as far as the fact shows them.

    Rows are digested one by one and summed, so that their order doesn't matter
    but repeated rows do; each table is reduced before the shuffle.
    """
    parts = {
        "shop_orders": ["customer_id", F.to_date("order_purchase_timestamp"), F.col("order_status") == status],
        "order_items": ["order_item_id", "product_id", "seller_id", "price", "freight_value"],
        "order_payments": ["payment_sequential", "payment_type", "payment_value"],
        "order_reviews": ["review_score"],
    }
    rows = []
    for name, columns in parts.items():
        # The nulls say which values are missing, which the digest alone skips.
        columns = [F.col(c) if isinstance(c, str) else c for c in columns]
        missing = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in columns])
        digest = F.xxhash64(F.lit(name), missing, *columns).cast("decimal(20,0)")
        rows.append(raw.get(name).select("order_id", digest.alias("mark")))
    return reduce(DataFrame.unionByName, rows).where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum("mark").alias("mark"))


def _read_parts(spark: SparkSession, root: str, content: dict, months: list[str]) -> DataFrame:
    schema = StructType.fromJson(content["schema"])
    paths = [store.version_path(root, NAME, content["parts"][month]) for month in months if month in content["parts"]]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_fact(spark: SparkSession, root: str, commit: store.Commit | None = None) -> DataFrame:
    """The stored fact with ``change``: what the last refresh (or that of ``commit``) did to each row."""
    commit = commit or store.last_commit(spark, root, NAME)
    if commit is None:
        raise FileNotFoundError(f"no stored fact under {root}")
    rows = _read_parts(spark, root, commit.content, sorted(commit.content["parts"]))
    change = F.when(F.col("written_by") == commit.content["run"], F.col("change")).otherwise(F.lit(KEPT))
    return rows.select(*FACT_COLUMNS, change.alias("change"))


def _with_change(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """New rows of some orders, each compared with the earlier rows of its line."""
    line = ["order_id", "order_item_id"]
    whole = F.struct(*FACT_COLUMNS)
    lines = earlier.groupBy(*line).agg(F.collect_set(whole).alias("earlier"))
    change = (
        F.when(F.col("earlier").isNull(), ADDED).when(F.array_contains("earlier", whole), KEPT).otherwise(CHANGED)
    )
    return new.join(lines, line, "left").select(*FACT_COLUMNS, change.alias("change"))


def refresh_fact(spark: SparkSession, raw: RawTables, root: str, status: str = DELIVERED) -> DataFrame:
    """Bring the fact stored under ``root`` up to date with ``raw``; the first run stores all of it.

    Returns the stored fact with ``change``: ``added`` for a line that the
    earlier fact did not have, ``kept`` for a row equal to an earlier one in all
    columns, else ``changed``. If nothing changed, no row is rewritten and all
    are ``kept``. Another run at the same time makes the later one fail.
    """
    last = store.last_commit(spark, root, NAME)
    version = store.new_version()

    def keep(table: DataFrame, name: str) -> DataFrame:
        """Write a table of this version and return it as read back."""
        path = store.version_path(root, NAME, f"{version}/{name}")
        table.write.parquet(path)
        return spark.read.schema(table.schema).parquet(path)

    marks = keep(order_marks(raw, status), "marks")
    content = {"run": version, "marks": f"{version}/marks"}
    if last is None:
        rows = fact_order_items(raw.order_items, raw.shop_orders, raw.order_payments, raw.order_reviews, status)
        rows, untouched = rows.withColumn("change", F.lit(ADDED)), {}
    else:
        old = spark.read.schema(marks.schema).parquet(store.version_path(root, NAME, last.content["marks"]))
        both = old.withColumnRenamed("mark", "old").join(marks, "order_id", "full")
        changed = keep(both.where(~F.col("old").eqNullSafe(F.col("mark"))).select("order_id"), "changed_orders")

        def of_changed(table: DataFrame) -> DataFrame:
            return table.join(changed, "order_id", "left_semi")

        sources = [of_changed(raw.get(t)) for t in ("order_items", "shop_orders", "order_payments", "order_reviews")]
        earlier = of_changed(_read_parts(spark, root, last.content, sorted(last.content["parts"])).select(*FACT_COLUMNS))
        new = keep(_with_change(fact_order_items(*sources, status), earlier), "new_rows")
        months = new.select(_month().alias("month")).union(earlier.select(_month())).distinct()
        touched = sorted(row["month"] for row in months.collect())  # at most one row per calendar month
        rest = _read_parts(spark, root, last.content, touched).select(*FACT_COLUMNS)
        rest = rest.join(changed, "order_id", "left_anti").withColumn("change", F.lit(KEPT))
        rows = rest.unionByName(new) if touched else None
        untouched = {month: path for month, path in last.content["parts"].items() if month not in touched}

    if rows is None:
        content |= {"parts": untouched, "schema": last.content["schema"]}
    else:
        rows = rows.withColumn("written_by", F.lit(version))
        folder = f"{version}/parts"
        # Large months are split over several files, and one task writes several small ones.
        by_month = rows.withColumn("month", _month()).hint("rebalance", F.col("month"))
        by_month.write.partitionBy("month").parquet(store.version_path(root, NAME, folder))
        written = store.folders_in(spark, store.version_path(root, NAME, folder))
        parts = {name.removeprefix("month="): f"{folder}/{name}" for name in written}
        content |= {"parts": untouched | parts, "schema": rows.schema.jsonValue()}
    number = store.commit(spark, root, NAME, content, last)
    return read_fact(spark, root, store.Commit(number, content))
