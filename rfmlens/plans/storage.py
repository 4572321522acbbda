"""Table writes, and tables that grow by appended changes, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_COMMIT_MARK = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def join_path(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [r.strip("/") for r in rest])


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Without
    one, intermediate tables go under the session's warehouse folder, which a cluster also
    names as shared storage; a job never picks a temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = join_path(spark.conf.get("spark.sql.warehouse.dir"), "_rfmlens_work")
    return root


def new_run_folder(spark: SparkSession, base: str | None = None, prefix: str = "run") -> str:
    """A fresh, uniquely named folder under ``base`` (default: the scratch root)."""
    return join_path(base or scratch_root(spark), f"{prefix}-{uuid.uuid4().hex}")


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_parquet_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` and return its row count, observed during the write (no second pass)."""
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(seen.get["rows"])


def write_all_counted(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Write independent tables as concurrent Spark jobs; return each one's row count.

    The jobs share the session's executors, so small writes fill cores a single job
    would leave idle. Any failure propagates after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        futures = {name: pool.submit(write_parquet_counted, df, path) for name, (df, path) in tables.items()}
        return {name: f.result() for name, f in futures.items()}


class VersionedTable:
    """A table stored as numbered, immutable versions ``<root>/v=<n>``, each of them whole.

    A version is visible only once Spark's commit mark exists in it, so a failed write never
    becomes the current table. Writing version ``n`` again replaces it, which makes a retried
    micro-batch idempotent. Of the versions that this object wrote, it keeps the newest and the
    one before, from which a retry starts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: set[int] = set()

    def versions(self) -> list[int]:
        """Committed versions in rising order."""
        out = []
        for name in list_children(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, join_path(self.root, name, _COMMIT_MARK)):
                out.append(int(name[2:]))
        return sorted(out)

    def path(self, version: int) -> str:
        return join_path(self.root, f"v={version:012d}")

    def read(self, below: int | None = None) -> DataFrame | None:
        """The newest version, or the newest one below a number; None if there is none."""
        versions = [v for v in self.versions() if below is None or v < below]
        return self.spark.read.parquet(self.path(versions[-1])) if versions else None

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        """Write a version and return it as stored."""
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.add(version)
        for old in [v for v in self.versions() if v < version][:-1]:
            self._remove(old)
        return self.spark.read.parquet(self.path(version))

    def _remove(self, version: int) -> None:
        if version in self._written:
            remove_own(self.spark, self.path(version))
            self._written.remove(version)


class ChangeTable:
    """A table kept as the rows that each batch appended; readers combine them.

    Batch ``n`` writes ``<root>/batch=<n>`` and touches nothing else, so its cost follows the batch and
    not the table. A batch that runs again replaces its own rows. ``combine`` turns appended rows into
    the table, and must do the same with a mix of combined and new rows. ``merge`` stores the combined
    rows so far as ``<root>/merged=<n>``, from which readers then start; run it now and then.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.combine = combine
        self._written: set[str] = set()

    def _committed(self, kind: str) -> list[int]:
        names = [n for n in list_children(self.spark, self.root) if n.startswith(f"{kind}=")]
        return sorted(int(n.partition("=")[2]) for n in names if path_exists(self.spark, join_path(self.root, n, _COMMIT_MARK)))

    def _write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(join_path(self.root, name))
        self._written.add(name)

    def append(self, rows: DataFrame, batch: int) -> None:
        self._write(rows, f"batch={batch}")

    def last_batch(self) -> int:
        """The number of the newest batch; -1 before the first."""
        return max([-1, *self._committed("merged"), *self._committed("batch")])

    def rows(self, after: int = -1, until: int | None = None) -> DataFrame:
        """The appended rows, not combined, of the batches after one and up to another.

        Batches that were merged can't be told apart any more, so a bound among them is an error.
        """
        merged = self._committed("merged")[-1:]
        if merged and (0 <= after < merged[0] or (until is not None and 0 <= until < merged[0])):
            raise ValueError(f"{self.root}: batches up to {merged[0]} are merged and can't be read apart")
        names = [f"merged={m}" for m in merged if after < m and until != -1]
        names += [f"batch={b}" for b in self._committed("batch") if b > max([after, *merged]) and (until is None or b <= until)]
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[join_path(self.root, n) for n in names])

    def read(self, until: int | None = None) -> DataFrame:
        """All rows so far, or up to a batch, combined."""
        return self.combine(self.rows(until=until))

    def merge(self) -> None:
        """Store the combined rows, and delete the files they replace if this object wrote them.

        Not while others read: they may still need these files.
        """
        batches = self._committed("batch")
        if not batches:
            return
        replaced = {f"batch={b}" for b in batches} | {f"merged={m}" for m in self._committed("merged") if m < batches[-1]}
        self._write(self.read(), f"merged={batches[-1]}")
        for name in replaced & self._written:
            remove_own(self.spark, join_path(self.root, name))
            self._written.remove(name)
