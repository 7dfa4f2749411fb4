"""Session settings and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Folders of stage tables written by this process.
_STAGED: list[str] = []


def build_session(master: str | None = None, app_name: str = "regiostat",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE on, UI off.

    Master and shuffle partitions are the caller's to choose: without them the
    values of ``spark-submit`` or the cluster's defaults hold.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and stage tables.

    Jobs write intermediate tables and streaming state below it, so that a
    lost executor never loses work that only lived on its local disk. On a
    cluster the setting must name shared storage; only a local session
    without one gets a scratch folder of its own.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own disk is the cluster's.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="regiostat-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints")
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


def stage_table(df, purpose: str = "stage"):
    """Write ``df`` once as Parquet below the checkpoint root and read it back.

    This cuts the lineage like a checkpoint, but computes the input only
    once, and the read-back table has file statistics, so later joins can
    be sized (and broadcast) from real numbers.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    _STAGED.append(path)
    return spark.read.parquet(path)


def remove_stage_tables(spark: SparkSession) -> None:
    """Delete the stage tables this process wrote; call it once their results are stored."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _STAGED:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        path.getFileSystem(conf).delete(path, True)
