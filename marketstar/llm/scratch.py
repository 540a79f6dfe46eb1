"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import gc
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; where a local session has none, a new temporary folder.

    On a cluster every executor would write to its own disk, so there the setting is required.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="marketstar-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


class Scratch:
    """Tables of one run, written once and read again, so that a lost executor never costs the steps before them.

    Unlike a checkpoint, a written table tells Spark its size, from which it
    chooses between a broadcast and a shuffle. Leaving the ``with`` block removes them.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.folder = spark, f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
        self._count = 0

    def keep(self, table: DataFrame) -> DataFrame:
        """Write a table and return it as read back."""
        self._count += 1
        path = f"{self.folder}/{self._count}"
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def release(self) -> None:
        """Let Spark remove the shuffle files of finished steps, which it does once their plans are garbage.

        Between two steps that each shuffle much, this halves the disk needed.
        """
        gc.collect()
        self.spark._jvm.System.gc()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
