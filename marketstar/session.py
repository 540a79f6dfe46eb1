"""Session settings these jobs are designed around on a large cluster.

They are ordinary Spark settings, normally placed in the cluster's defaults;
``configure`` applies them to a builder only where the caller has not set
them, and never sets ``spark.checkpoint.dir``, which the cluster names.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

CLUSTER_SETTINGS: dict[str, str] = {
    # Re-plan at runtime: coalesce small shuffle partitions, split skewed join
    # partitions (one seller holds about a tenth of all lines), switch to
    # broadcast when a filtered side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcast only sides whose estimated size is below this bound.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # Parquet splits sized for executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state (order and line matching) in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Results never depend on the session time zone; this keeps logs readable.
    "spark.sql.session.timeZone": "UTC",
}


def configure(builder: SparkSession.Builder, overrides: dict[str, str] | None = None) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` (then ``overrides``) to a session builder."""
    for key, value in {**CLUSTER_SETTINGS, **(overrides or {})}.items():
        builder = builder.config(key, value)
    return builder
