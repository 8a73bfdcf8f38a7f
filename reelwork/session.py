"""Session helpers: a local session for tests and tools, and shared-folder lookup.

Library functions never create their own session; they take the caller's.
`local_session` is for tests, tools and the command line.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "reelwork") -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.pythonUDF.arrow.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by spark.checkpoint.dir.

    Streaming checkpoints, lineage cuts and job outputs without an explicit
    location go below it. On a cluster it must be set by the deployment. A
    local-mode session (one machine) without it gets a fresh temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="reelwork-", dir="/tmp"))
    raise RuntimeError(f"{CHECKPOINT_CONF} is not set; pass an explicit location or set it on the session")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use spark.checkpoint.dir when set, else set it to `fallback` (tests and tools only)."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        path = fallback
    spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def used_once(df: DataFrame) -> DataFrame:
    """The same rows, for one action: when it ends, Spark deletes the shuffle files written for it.

    Otherwise they stay until the driver happens to collect its garbage, and jobs of many
    steps fill the disks with files that nobody reads again.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP_CONF, None)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return df.select("*")  # a frame keeps the setting under which it was made
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(SHUFFLE_CLEANUP_CONF, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the checkpoint folder; no shuffle files are left of the work on them."""
    return used_once(df).checkpoint()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
