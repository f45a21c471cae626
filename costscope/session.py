"""Session helpers: the settings every job assumes, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. UTC is required: all exports carry UTC instants and
# "UTC day" / "UTC hour" buckets are computed with session-zone functions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "costscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: day, hour and minute buckets are UTC by definition."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Persistent state (current-state tables, stream checkpoints, landed
    outputs) lives below it, so it must be storage every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session with no setting gets its own scratch folder.
        root = tempfile.mkdtemp(prefix="costscope-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def kept_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder below the checkpoint root where a job keeps its table for one source from run to run."""
    return f"{checkpoint_root(spark)}/{name}/kept-{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any storage that Spark can reach; none if the folder does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
