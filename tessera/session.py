"""Session settings and the shared work folder.

Intermediate tables, checkpoints and job outputs go under the folder named by
``spark.checkpoint.dir``, which on a cluster must be shared storage (HDFS, S3,
...). The setting is read from the session; a fresh local folder is created
only when Spark runs in local mode and nothing is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the plans of this library at scale: adaptive execution
# re-plans joins and coalesces partitions at runtime, splits skewed join
# partitions, and broadcasts a join side only after measuring it (static
# broadcasts from size estimates are off); Arrow carries the batches of the
# few pandas kernels.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the session's checkpoint folder, or ``spark.checkpoint.dir``. In local
    mode with neither set, a fresh temporary folder becomes the checkpoint
    folder; on a cluster an unset folder is an error, since a machine-local
    folder is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def state_root(spark: SparkSession) -> str:
    """A folder that outlives the application, for state a restarted job resumes from.

    Spark places each application's checkpoints in a new subfolder of the
    configured checkpoint folder; resumable state sits beside those, under the
    configured folder itself.
    """
    return f"{_stable_base(spark)}/tessera-state"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


def _stable_base(spark: SparkSession) -> str:
    """The configured checkpoint folder itself (Spark adds a subfolder per application)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return configured.rstrip("/") if configured else checkpoint_root(spark).rsplit("/", 1)[0]


def output_root(spark: SparkSession) -> str:
    """Default parent folder for the tables that jobs write.

    It outlives the application, so versioned tables (such as solver weights
    per run) keep their history across runs; one-off outputs get a new folder
    per call (:func:`output_dir`).
    """
    return f"{_stable_base(spark)}/tessera-out"


def output_dir(spark: SparkSession, name: str) -> str:
    """A new output folder path for one job run."""
    return f"{output_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def collect_pandas(df):
    """``df.toPandas()`` through Arrow batches, whatever the session default.

    Used only for model-sized results (weights, statistics of one round).
    """
    spark = df.sparkSession
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        return df.toPandas()
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def frame_from_pandas(spark: SparkSession, pdf, schema=None):
    """``spark.createDataFrame(pdf)`` through Arrow, for model-sized tables."""
    key = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        return spark.createDataFrame(pdf, schema) if schema is not None else spark.createDataFrame(pdf)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def spread(df, rows: int | None = None, rows_per_partition: int = 20_000):
    """Round-robin ``df`` over the cluster's task slots.

    Iterative solvers scan their input once per step; adaptive execution may
    have coalesced a small input into very few partitions, which would run
    every step in one task. With a known row count, small inputs get fewer
    partitions, so a step does not pay for idle tasks.
    """
    slots = max(1, df.sparkSession.sparkContext.defaultParallelism)
    parts = slots if rows is None else min(slots, max(1, -(-int(rows) // rows_per_partition)))
    return df.repartition(parts)


def path_identity(path: str) -> str:
    """A stable name for a data location: URIs as given, local paths made absolute."""
    import os

    path = path.rstrip("/")
    return path if "://" in path else os.path.abspath(path)
