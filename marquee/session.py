"""Session helpers: a local session for tests and tools, and the shared work folder.

Jobs that persist tables or streaming checkpoints write under the folder the
cluster names in ``spark.checkpoint.dir``; a session that does not name one
gets a folder under the SQL warehouse, which is shared storage on a cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marquee") -> SparkSession:
    """A local session with AQE on, UTC session time, and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """Root of the shared folder for job output, checkpoints and model files."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, keeping a folder the cluster already set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark) + "/rdd-checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """Folder for a named output under the shared root.

    ``fresh`` adds a unique suffix, for runs that must not resume state left
    by an earlier run (for example a streaming checkpoint over new input).
    """
    path = f"{shared_root(spark)}/marquee/{name}"
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path
