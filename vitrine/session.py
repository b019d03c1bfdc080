"""Session and work-area helpers.

Jobs that write tables, sinks or checkpoints need a shared folder every
executor can reach.  That folder is the cluster's ``spark.checkpoint.dir``; it
is read from the session and only created here when the session runs in local
mode without one (tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "vitrine",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and staged outputs.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh temporary folder is created and registered as the
    checkpoint directory; on a cluster an unset directory is an error, since a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return _strip_uuid_suffix(sc.getCheckpointDir() or current)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} must name a shared folder on a cluster"
        )
    root = tempfile.mkdtemp(prefix="vitrine-work-")
    sc.setCheckpointDir(root)
    spark.conf.set(_CHECKPOINT_KEY, root)
    return root


def _strip_uuid_suffix(path: str) -> str:
    # SparkContext.setCheckpointDir appends a per-application uuid folder; the
    # work area sits beside it, in the folder the cluster named.
    head, tail = os.path.split(path.rstrip("/"))
    try:
        uuid.UUID(tail)
        return head
    except ValueError:
        return path


def run_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work area for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_tag() -> str:
    """A short unique tag, used to give one run its own catalog namespace."""
    return uuid.uuid4().hex[:10]
