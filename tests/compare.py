"""Compare a Spark DataFrame with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from marketstar.schemas import RAW_TABLES


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return round(float(value), 2)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    if not only_spark and not only_sql:
        return ""
    return f"spark-only {sum((a - b).values())}: {only_spark}\nsql-only {sum((b - a).values())}: {only_sql}"
