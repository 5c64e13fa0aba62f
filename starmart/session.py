"""Session helpers: building a session and locating shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, ANSI semantics, adaptive
# execution (partition coalescing and skew-join splitting at run time).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Let Spark delete checkpoint files once their DataFrames are out of scope.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Target bytes per shuffle partition after adaptive coalescing, and per scan split.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a cluster run over about ``input_bytes`` of staged data.

    Shuffle partitions start at one per ``PARTITION_BYTES`` of input (at
    least twice the cores) and adaptive execution coalesces the small ones;
    a partition several times the median is split by the skew-join rule, so
    one hot key does not land in one task.
    """
    partitions = max(2 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        **DEFAULT_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
    }


def get_session(app_name: str = "starmart", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Return the active session, or build one with ``DEFAULT_CONF`` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Tables written between stages and lineage cuts go here, never to a
    machine-local folder, so that a lost executor cannot lose them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for it")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run's tables."""
    return f"{shared_dir(spark)}/starmart/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh scratch folder and read back, so that it is computed once.

    Parquet files take much less space than a checkpoint, which is not compressed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
