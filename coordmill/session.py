"""Session settings and shared working folders.

Jobs that cut lineage or stage output need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; this module reads that
setting and only falls back to a private folder when Spark runs in local mode
with the setting absent (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "coordmill",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ANSI mode stays on (the Spark 4 default) so that overflow and malformed
    casts raise instead of silently producing nulls.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Checkpoint files of tables no longer referenced are removed by
               # Spark's cleaner, so long-running streams do not fill the folder.
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, taking it from the session.

    Order: a folder already set on the SparkContext, then the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with neither
    gets a private temporary folder; on a cluster the setting is required,
    because a machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="coordmill-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder.

    Used for intermediate row tables of the jobs and for the outputs of the
    query functions.  Nothing is created until a job writes to it.
    """
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are persisted, then checkpointed reliably into the shared
    checkpoint folder (surviving lost executors) and released from memory.
    Persisting first matters: a checkpoint alone computes its input twice,
    once for the action and once more to write the files.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done
