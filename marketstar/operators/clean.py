"""Load the raw tables despite bad rows: drop copies, set bad rows aside with their reasons, store the rest.

Tables are cleaned after the tables they refer to, so that the children of a
row set aside are set aside too. Each table is written once, split into good
and bad rows; all of them become current together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from marketstar.schemas import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES
from marketstar.sources import store
from marketstar.sources.raw import RawTables

NAME = "clean_raw"
SPLIT, REASONS = "quarantined", "reasons"


def with_reasons(table: DataFrame, name: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The table without copies, and with ``reasons``: every rule that each row breaks, none for a good row.

    A row breaks a rule if a key column is null, another row has its key, a
    text is longer than declared, or a reference names no row of ``parents``.
    A table without a key keeps its copies. What is rare is found first, from
    the keys and references alone: digests of keys that occur again, and values
    without a parent. So rows are compared in full only where a key may repeat.
    """
    key = PRIMARY_KEYS.get(name)
    faults = []
    rows = table
    if key:
        keyed = table.withColumn("_digest", F.xxhash64(*key))
        again = keyed.groupBy("_digest").agg(F.count("*").alias("_rows")).where("_rows > 1")
        again = store.keep(again.select("_digest"))
        single = keyed.join(again, "_digest", "left_anti").select(*table.columns, F.lit(False).alias("_repeated"))
        rows = keyed.join(again, "_digest", "left_semi").select(*table.columns).distinct()
        faults += [F.when(F.col(c).isNull(), f"{c} is null") for c in key]
        # Keys are counted before they are joined back, so a hot key is one row on that side.
        counted = rows.groupBy(*key).agg(F.count("*").alias("_rows")).where("_rows > 1")
        repeated = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key], F.col("_rows").isNotNull())
        rows = rows.join(counted, list(key), "left").select(*table.columns, repeated.alias("_repeated"))
        rows = single.unionByName(rows)
        faults.append(F.when(F.col("_repeated"), f"{', '.join(key)} is not unique"))
    for column, limit in COLUMN_LIMITS.get(name, {}).items():
        faults.append(F.when(F.char_length(column) > limit, f"{column} is longer than {limit}"))
    for child, column, parent, parent_key in FOREIGN_KEYS:
        if child == name:
            lost = f"_{column}_lost"
            values = table.select(column).where(F.col(column).isNotNull()).distinct()
            values = values.join(parents[parent].select(F.col(parent_key).alias(column)), column, "left_anti")
            rows = rows.join(store.keep(values.withColumn(lost, F.lit(True))), column, "left")
            faults.append(F.when(F.col(lost), f"{column} is not in {parent}"))
    return rows.select(*table.columns, F.array_compact(F.array(*faults)).alias(REASONS))


def _waves() -> list[list[str]]:
    """Tables in groups, each of which refers only to earlier ones."""
    waves, done = [], set()
    while len(done) < len(RAW_TABLES):
        parents = {t: {p for child, _, p, _ in FOREIGN_KEYS if child == t} for t in RAW_TABLES if t not in done}
        waves.append([t for t, needed in parents.items() if needed <= done])
        done.update(waves[-1])
    return waves


def _read(spark: SparkSession, path: str, name: str, quarantined: bool) -> DataFrame:
    schema = StructType([*RAW_SCHEMAS[name], StructField(REASONS, ArrayType(StringType())), StructField(SPLIT, BooleanType())])
    rows = spark.read.schema(schema).parquet(f"{path}/{name}")
    rows = rows.where(F.col(SPLIT) == quarantined).drop(SPLIT)
    return rows if quarantined else rows.drop(REASONS)


def clean_load(spark: SparkSession, raw: RawTables, root: str | None = None) -> DataFrame:
    """Clean and store all raw tables; one row per table with its numbers of rows.

    row_count is copies_dropped (rows equal in every column to another), plus
    quarantined, plus stored. A rerun replaces the stored rows and those set
    aside; a failed one leaves both as they were.
    """
    root = root or store.default_store_root(spark, "clean")
    version = store.new_version()
    path = store.version_path(root, NAME, version)
    good: dict[str, DataFrame] = {}

    def clean(name: str) -> tuple[str, int, int, int, int]:
        table = raw.get(name)
        rows = with_reasons(table, name, good).withColumn(SPLIT, F.size(REASONS) > 0)
        rows.write.partitionBy(SPLIT).parquet(f"{path}/{name}")
        given, stored, aside = (t.count() for t in (table, *(_read(spark, path, name, q) for q in (False, True))))
        return name, given, given - stored - aside, aside, stored

    report = []
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        for wave in _waves():
            report += pool.map(clean, wave)
            good |= {name: _read(spark, path, name, False) for name in wave}
    store.make_current(spark, root, NAME, version)
    return spark.createDataFrame(
        report, "table_name string, row_count long, copies_dropped long, quarantined long, stored long"
    )


def _current(spark: SparkSession, root: str | None) -> str:
    root = root or store.default_store_root(spark, "clean")
    path = store.current_version(spark, root, NAME)
    if path is None:
        raise FileNotFoundError(f"no clean tables under {root}")
    return path


def read_clean(spark: SparkSession, root: str | None = None) -> RawTables:
    """The good rows of all raw tables."""
    path = _current(spark, root)
    return RawTables(**{name: _read(spark, path, name, False) for name in RAW_TABLES})


def read_quarantine(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The rows of one raw table that were set aside, with table_name and all their reasons."""
    return _read(spark, _current(spark, root), name, True).withColumn("table_name", F.lit(name))
