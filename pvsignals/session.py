"""Session helpers: building a session and locating the shared work folder.

Jobs that write tables, checkpoints or model files put them under the folder the
cluster names in ``spark.checkpoint.dir``.  Only a local session without that setting
gets a private temporary folder; a cluster session without it is an error, because a
machine-local folder is not visible to the executors.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "pvsignals", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str = "8g", checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    ``driver_memory`` only applies when this call starts the JVM (a new local session);
    concurrent model fits keep their trees on the driver.  ``checkpoint_dir`` names the
    shared work folder and, like it, only counts for a session that this call starts.
    So does the kind of socket to Python workers: boosted trees take thousands of small
    stages, and over TCP each waits some 40 ms for a delayed acknowledgement.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.unix.domain.socket.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide work folder: ``spark.checkpoint.dir`` or the context's checkpoint dir.

    A local session with neither gets a fresh temporary folder, registered as its
    checkpoint directory so that ``DataFrame.checkpoint`` and MLlib use it too.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="pvsignals-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the context has a checkpoint directory (needed by ``checkpoint()``)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of ``job`` under the shared work folder."""
    stamp = time.strftime("%Y%m%d-%H%M%S")
    return f"{shared_dir(spark)}/pvsignals/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def checkpointed(df, eager: bool = True):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)
