"""Stored copies of tables: replaced in full or in part, never half-written.

A stored table, or set of tables stored together, lives under ``<root>/<name>/``.
Data goes to new folders next to the old ones. Then a new numbered file in
``_log`` says which folders make up the copy; commit files are never changed,
and the last complete one counts. So a failed or stopped write leaves the
previous copy readable, and a rerun simply writes another one. Old versions are
left in place; how long to keep them is a storage policy, not a job's decision.

All files are reached through Hadoop's file system API, as Spark reaches the
tables, so the root can be any folder that Spark can write. It defaults to the
shared folder that the cluster names in ``spark.checkpoint.dir``, or to the
warehouse folder when that is unset.
"""

from __future__ import annotations

import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_LOG = "_log"


class Commit(NamedTuple):
    """One state of a stored table: its number, and what it consists of."""

    number: int
    content: dict


class CommitConflict(RuntimeError):
    """Another run has committed since this one read the table."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the warehouse folder when the setting is absent.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def keep(table: DataFrame) -> DataFrame:
    """Compute a table once and read it from the shared folder from then on, also after an executor is lost.

    Unlike a checkpoint, the copy is compressed, its columns are read one by one, and it tells Spark its
    size, from which Spark chooses between a broadcast and a shuffle.
    """
    spark = table.sparkSession
    path = f"{shared_folder(spark)}/marketstar/kept/{new_version()}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def default_store_root(spark: SparkSession, area: str) -> str:
    """A folder for stored tables inside the session's shared checkpoint folder."""
    return f"{shared_folder(spark)}/marketstar/{area}"


def _hadoop(spark: SparkSession, uri: str):
    """The file system of a path, and the path."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _log_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/{_LOG}"


def _commit_numbers(spark: SparkSession, root: str, name: str) -> list[int]:
    fs, folder = _hadoop(spark, _log_folder(root, name))
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def last_commit(spark: SparkSession, root: str, name: str) -> Commit | None:
    """The current state of a stored table, or None if it was never stored.

    A commit file that its writer did not finish doesn't count.
    """
    for number in reversed(_commit_numbers(spark, root, name)):
        fs, path = _hadoop(spark, f"{_log_folder(root, name)}/{number:012d}.json")
        stream = fs.open(path)
        try:
            text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return Commit(number, json.loads(text))
        except ValueError:
            continue
    return None


def commit(spark: SparkSession, root: str, name: str, content: dict, after: Commit | None = None) -> int:
    """Make ``content`` the current state of a stored table; returns the commit's number.

    ``after`` is the state that the new one was derived from. If another run
    has committed since, nothing is written and ``CommitConflict`` is raised.
    """
    numbers = _commit_numbers(spark, root, name)
    if after is not None and last_commit(spark, root, name).number != after.number:
        raise CommitConflict(f"{name} under {root} has changed since commit {after.number}")
    number = (numbers[-1] if numbers else 0) + 1
    fs, path = _hadoop(spark, f"{_log_folder(root, name)}/{number:012d}.json")
    out = fs.create(path, False)  # fails if the file exists
    out.write(bytearray(json.dumps(content).encode("utf-8")))
    out.close()
    return number


def new_version() -> str:
    """A name for a folder that no other run uses."""
    return f"v-{uuid.uuid4().hex}"


def version_path(root: str, name: str, version: str) -> str:
    return f"{root.rstrip('/')}/{name}/{version}"


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of the stored copy of ``name``, or None if never stored."""
    last = last_commit(spark, root, name)
    return version_path(root, name, last.content["version"]) if last else None


def write_version(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new, not yet current, version of ``name``; returns the version."""
    version = new_version()
    df.write.mode("errorifexists").parquet(version_path(root, name, version))
    return version


def folders_in(spark: SparkSession, uri: str) -> list[str]:
    """Names of the folders within a folder."""
    fs, path = _hadoop(spark, uri)
    return sorted(status.getPath().getName() for status in fs.listStatus(path) if status.isDirectory())


def discard_version(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Remove a version this run wrote with ``write_version`` and did not make current."""
    if not version.startswith("v-") or "/" in version:
        raise ValueError(f"not a version folder: {version}")
    if current_version(spark, root, name) == version_path(root, name, version):
        raise ValueError(f"{name}/{version} is the current version")
    fs, path = _hadoop(spark, version_path(root, name, version))
    fs.delete(path, True)


def make_current(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Let ``name`` consist of a complete version written by ``write_version``."""
    commit(spark, root, name, {"version": version})


def replace_tables(
    frames: dict[str, DataFrame],
    root: str,
    name: str,
    *,
    layout: dict[str, dict] | None = None,
) -> str:
    """Write several tables as one new version of ``name`` and switch to it at once.

    Each table goes to ``<version>/<table>``; the commit comes only after all
    of them are complete, so readers see either the old set or the new one.
    ``layout`` gives per-table ``repartition_by_range`` and ``sort_within``.
    """
    if not frames:
        raise ValueError("nothing to store")
    spark = next(iter(frames.values())).sparkSession
    version = new_version()
    base = version_path(root, name, version)

    def write(item: tuple[str, DataFrame]) -> None:
        table, df = item
        options = (layout or {}).get(table, {})
        out = df
        if options.get("repartition_by_range"):
            out = out.repartitionByRange(*options["repartition_by_range"])
        if options.get("sort_within"):
            out = out.sortWithinPartitions(*options["sort_within"])
        out.write.mode("errorifexists").parquet(f"{base}/{table}")

    # One Spark job per table, submitted together: small tables fill the slots
    # a large one leaves idle. Any failure is raised before the commit.
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        list(pool.map(write, frames.items()))
    make_current(spark, root, name, version)
    return base


def read_tables(spark: SparkSession, root: str, name: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Read the current version of a set stored with ``replace_tables``."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no stored copy of {name} under {root}")
    return {table: spark.read.parquet(f"{path}/{table}") for table in tables}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the current stored copy of ``name``."""
    path = current_version(spark, root, name)
    if path is None:
        raise FileNotFoundError(f"no stored copy of {name} under {root}")
    return spark.read.parquet(path)
