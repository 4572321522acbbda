"""A Spark session configured for the library's plans."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from measured sizes (a side
# is broadcast only when its shuffled size is under the threshold), splits skewed join
# partitions such as the guest account's, and coalesces small shuffle partitions. Wall-clock
# timestamps are typed without a zone. Streaming state (one entry per order) lives in RocksDB,
# off the JVM heap, so it can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
    "spark.sql.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "rfmlens", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
