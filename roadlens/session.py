"""Session settings and the shared folder for checkpoints and job output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app: str = "roadlens", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024**2) -> dict[str, str]:
    """Shuffle and scan settings for an input of ``input_bytes``.

    Every ordered job shuffles its input once by trip and time bucket, so the
    shuffle must start with enough partitions for each to fit an executor
    task (about ``partition_bytes`` of input); adaptive execution then merges
    partitions that turn out small. Adaptive execution never splits a large
    partition, so the starting number is what bounds task size. For 100 TB
    at 256 MB this gives about 400,000 shuffle partitions.
    """
    parts = max(8, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Raises when neither is set: job state must never go to a machine-local
    folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/roadlens/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back: computed
    once, and each reader takes only the columns it needs."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
