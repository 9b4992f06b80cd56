"""Spark session settings and the shared work folder.

The settings favour large clusters: adaptive execution re-plans joins and
coalesces shuffle partitions at runtime, skewed join partitions are split,
and every timestamp is read and written in UTC.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job in the library relies on.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # what Python tasks hold at a time, however long the texts are
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  shuffle_partitions: int | None = None, max_partition_bytes: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the library's settings applied.

    ``shuffle_partitions`` should be sized so that one shuffle partition holds
    roughly 100-200 MB at the target scale; adaptive execution coalesces the
    small ones. ``max_partition_bytes`` (e.g. ``"256m"``) caps the input split
    read by one scan task, so a task's working set fits executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage (HDFS, object store). Only a
    local-mode session without the setting gets a fresh temporary folder, which
    is then also registered as the checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not _checkpoint_registered(spark):
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="vitrine-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def _checkpoint_registered(spark: SparkSession) -> bool:
    return spark.sparkContext._jsc.sc().checkpointDir().isDefined()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/runs/{label}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    """Join path pieces with '/', for both local paths and URIs."""
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def materialize(df, label: str = "stage"):
    """Write ``df`` once as Parquet under the shared folder and return it read back.

    Cuts the lineage for operators that read the same input in several
    branches: upstream work (e.g. de-duplication) runs once, a lost executor
    recomputes only from this table, and each branch reads just its columns.
    """
    spark = df.sparkSession
    path = join_path(shared_dir(spark), "stages", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.parquet(path)
