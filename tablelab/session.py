"""Spark session helpers: a configured local session for tests and tools, and the
shared checkpoint folder that long lineages are cut against."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: AQE re-plans joins at runtime (broadcasting a side only
# once its measured size is under the threshold, splitting skewed partitions otherwise),
# and timestamps are interpreted without a zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tablelab") -> SparkSession:
    """A local session for tests and command-line runs (one JVM, ``cores`` threads)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this setting names shared storage and is required. A local session without it
    gets a fresh folder under the system temporary directory.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="tablelab-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared checkpoint folder for intermediate tables."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Location of one parquet table inside a folder of tables."""
    return os.path.join(base_dir, f"{name}.parquet")


def artifacts_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for saved models, leaderboards and reports trained on the tables of ``data_dir``.

    ``tablelab.artifacts.dir`` in the session settings names the root; without it the root is a
    folder under the shared checkpoint folder. Each table folder gets its own sub-folder.
    """
    root = spark.conf.get("tablelab.artifacts.dir", None) or (ensure_checkpoint_dir(spark).rstrip("/") + "/tablelab-artifacts")
    tag = os.path.basename(os.path.normpath(data_dir)) + "-" + uuid.uuid5(uuid.NAMESPACE_URL, os.path.abspath(data_dir)).hex[:8]
    return f"{root}/{tag}"
