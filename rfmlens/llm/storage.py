"""Cuts lineage in storage that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers each that are still sent to every executor.
BROADCAST_ROWS = 1_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the session's checkpoint folder and read it from there.

    The folder is the one already set on the session, or else `spark.checkpoint.dir`. Without
    either this fails: a folder of one machine would be lost with that machine.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from `spark.checkpoint.dir` if it is not set yet."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def small_side(keys: DataFrame) -> DataFrame:
    """Broadcast a materialized table of keys if it is small, so that the other side stays put.

    Beyond `BROADCAST_ROWS` the join shuffles both sides instead; the result is the same.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def sample_rows(rows: DataFrame, n: int, *columns: str) -> DataFrame:
    """At most `n` rows, those with the lowest hash of some columns. Reruns give the same rows.

    Of a larger table only about twice as many rows are sorted, chosen by a bound on the hash, so what
    reaches the last task does not grow with the input. Fewer than `n` are left only if about half
    of the rows or more are equal in these columns.
    """
    by_hash = F.xxhash64(*columns)
    share = (2 * n + 100) / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(by_hash < int((share - 0.5) * 2**64))
    return rows.orderBy(by_hash).limit(n)


class WrittenTables:
    """Writes one Parquet table after the other to the shared folder and keeps only the last."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.last: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write `df`, drop the table written before it, and read the new one."""
        path = f"{shared_folder(self.spark)}/table-{uuid.uuid4()}"
        df.write.parquet(path)
        if self.last:
            old = self.spark._jvm.org.apache.hadoop.fs.Path(self.last)
            old.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(old, True)
        self.last = path
        return self.spark.read.parquet(path)
