"""Session helpers: building a session and finding shared folders for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "agora",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    Adaptive execution stays on so Spark can coalesce small shuffle partitions,
    split skewed join partitions and switch to broadcast joins when a side turns
    out small at run time.  The web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context).  On a cluster it must be set to a folder every executor can reach;
    the function refuses to invent one there.  In local mode, where any folder
    is shared, a fresh temporary folder is registered when none is set.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="agora-"))
        d = spark.sparkContext.getCheckpointDir()
    return d.rstrip("/")


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/agora-output/{name}-{uuid.uuid4().hex}"
