"""Load the raw tables: parse with the declared schemas, check, and replace the stored copies that pass.

Each table is first written once as a new, not yet current, typed version
(the nine writes run as concurrent jobs); parsing every column there is what
makes a malformed value fail that table (and only that table). The checks then run on the typed copies, all nine in
one job of grouped aggregations and anti joins, and only tables whose checks
are all zero become current. A failed table keeps its previous stored copy, against
which references to it are then checked (none exist if it was never stored),
and a rerun writes fresh versions, so a stop at any point leaves the stored
tables as they were or as a complete new load.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from marketstar.operators.checks import orphan_count, primary_key_violations
from marketstar.schemas import COLUMN_LIMITS, FOREIGN_KEYS, PRIMARY_KEYS, RAW_SCHEMAS, RAW_TABLES
from marketstar.sources import store
from marketstar.sources.raw import read_raw_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("row_count", LongType()),
        StructField("null_keys", LongType()),
        StructField("duplicate_keys", LongType()),
        StructField("orphan_rows", LongType()),
        StructField("limit_violations", LongType()),
        StructField("loaded", BooleanType()),
    ]
)
CHECK_COLUMNS = ("null_keys", "duplicate_keys", "orphan_rows", "limit_violations")


def limit_violation_rows(table: DataFrame, limits: dict[str, int]) -> DataFrame:
    """One row: rows holding at least one text longer than its declared length (characters)."""
    too_long = reduce(lambda a, b: a | b, [F.char_length(F.col(c)) > F.lit(n) for c, n in limits.items()])
    return table.agg(F.count_if(F.coalesce(too_long, F.lit(False))).cast("bigint").alias("limit_violations"))


def table_report(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """One report row for ``name``; every part is a one-row aggregate read as a scalar subquery."""
    table = tables[name]
    key = PRIMARY_KEYS.get(name)
    if key:
        keys = primary_key_violations(table, key)
        null_keys, duplicate_keys = keys.select("null_keys").scalar(), keys.select("duplicate_keys").scalar()
    else:
        null_keys = duplicate_keys = F.lit(0).cast("bigint")
    references = [
        orphan_count(table, column, tables[parent], parent_column).select("orphan_rows").scalar()
        for child, column, parent, parent_column in FOREIGN_KEYS
        if child == name
    ]
    orphans = reduce(lambda a, b: a + b, references) if references else F.lit(0).cast("bigint")
    limits = COLUMN_LIMITS.get(name)
    violations = (
        limit_violation_rows(table, limits).select("limit_violations").scalar()
        if limits
        else F.lit(0).cast("bigint")
    )
    return table.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"),
        "row_count",
        null_keys.alias("null_keys"),
        duplicate_keys.alias("duplicate_keys"),
        orphans.alias("orphan_rows"),
        violations.alias("limit_violations"),
    )


def check_report(tables: dict[str, DataFrame], names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """The report rows of ``names`` (lazy), with ``loaded`` true when all four checks are 0."""
    rows = reduce(DataFrame.unionByName, [table_report(name, tables) for name in names])
    passed = reduce(lambda a, b: a & b, [F.col(c) == 0 for c in CHECK_COLUMNS])
    return rows.withColumn("loaded", F.coalesce(passed, F.lit(False)))


def load_raw_tables(
    spark: SparkSession,
    tables_dir: str,
    fmt: str = "parquet",
    store_root: str | None = None,
) -> DataFrame:
    """Parse, check and store the nine raw tables; returns the nine-row report.

    The report is nine rows, so it is collected to decide which versions to
    make current, and returned as a DataFrame.
    """
    root = store_root or store.default_store_root(spark, "raw")
    staged: dict[str, DataFrame] = {}
    versions: dict[str, str] = {}
    sources = {name: read_raw_table(spark, tables_dir, name, fmt) for name in RAW_TABLES}
    # The nine writes run as concurrent Spark jobs; each table's outcome is its own.
    with ThreadPoolExecutor(max_workers=len(RAW_TABLES)) as pool:
        writes = {name: pool.submit(store.write_version, sources[name], root, name) for name in RAW_TABLES}
    for name in RAW_TABLES:
        try:
            versions[name] = writes[name].result()
            staged[name] = spark.read.schema(RAW_SCHEMAS[name]).parquet(store.version_path(root, name, versions[name]))
        except Exception as error:  # the table's own parse failure; the others go on
            log.warning("raw table %s failed to load: %s", name, error)
            # Its children are checked against its previous stored copy, which stays current.
            stored = store.current_version(spark, root, name)
            staged[name] = (
                spark.read.schema(RAW_SCHEMAS[name]).parquet(stored)
                if stored
                else spark.createDataFrame([], RAW_SCHEMAS[name])
            )
    checked = tuple(name for name in RAW_TABLES if name in versions)
    rows = {row["table_name"]: row for row in check_report(staged, checked).collect()} if checked else {}
    report = []
    for name in RAW_TABLES:
        row = rows.get(name)
        if row is None:
            report.append((name, None, None, None, None, None, False))
            continue
        if row["loaded"]:
            store.make_current(spark, root, name, versions[name])
        else:
            # The staged copy was written by this run and failed its checks.
            store.discard_version(spark, root, name, versions[name])
        report.append(tuple(row[field.name] for field in REPORT_SCHEMA.fields))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def read_loaded_tables(spark: SparkSession, store_root: str | None = None) -> dict[str, DataFrame]:
    """The current stored copies of the raw tables."""
    root = store_root or store.default_store_root(spark, "raw")
    return {name: store.read_table(spark, root, name) for name in RAW_TABLES}
