"""Read the nine raw marketplace tables with their declared schemas.

Parquet and CSV inputs are both read with the schema from
``marketstar.schemas``; nothing is inferred. A value that does not fit its
declared type fails the read of that table (CSV in ``FAILFAST`` mode, Parquet
because the file's physical type must match the requested one).
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from marketstar.schemas import MULTILINE_TABLES, RAW_SCHEMAS

# A sentinel that never occurs in the data, so that a quoted empty CSV field
# stays an empty string while an unquoted empty field becomes NULL.
_CSV_NULL_SENTINEL = "\u0001"


@dataclass(frozen=True)
class RawTables:
    """The nine raw tables as lazy DataFrames."""

    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame
    geolocation: DataFrame
    shop_orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    order_reviews: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    def replace(self, **changes: DataFrame) -> "RawTables":
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        values.update(changes)
        return RawTables(**values)


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from Parquet, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(path)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw table from a comma-delimited file with a header row.

    Columns bind by position to the declared schema. Quotes are escaped by
    doubling; one malformed row aborts the read. Only the reviews table holds
    free text that may span lines, so only it gives up splittable reads.
    """
    options = {
        "header": True,
        "enforceSchema": True,
        "sep": ",",
        "quote": '"',
        "escape": '"',
        "nullValue": _CSV_NULL_SENTINEL,
        "emptyValue": "",
        "mode": "FAILFAST",
        "multiLine": table in MULTILINE_TABLES,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    }
    return spark.read.schema(RAW_SCHEMAS[table]).options(**options).csv(path)


def read_raw_table(spark: SparkSession, tables_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    path = table_path(tables_dir, table, fmt)
    if fmt == "parquet":
        return read_raw_parquet(spark, path, table)
    if fmt == "csv":
        return read_raw_csv(spark, path, table)
    raise ValueError(f"unsupported raw format: {fmt}")


def read_raw_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> RawTables:
    """All nine raw tables under ``tables_dir`` (``<table>.<fmt>`` each)."""
    return RawTables(**{name: read_raw_table(spark, tables_dir, name, fmt) for name in RAW_SCHEMAS})
