"""Session helpers: a local session for scripts and tests, and the shared folder jobs write to.

Jobs that persist results (feature tables, models, checkpoints) write below the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be shared storage on a cluster; on a
local master without the setting a fresh temporary folder is used instead.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger("ratinglab")


def local_session(cores: int = 8, app: str = "ratinglab", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC timestamps.

    Joins are broadcast only where the library checked the side's size, or where adaptive
    execution measured it at run time; plan-time size estimates never decide a broadcast.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.default.parallelism", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", "-1")
        .config("spark.sql.adaptive.autoBroadcastJoinThreshold", "10MB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    The session's setting wins. Only a local master without the setting gets a fresh
    temporary folder; a cluster without it is an error, because executors could not see a
    machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ratinglab-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing path below the shared folder, for one run of one job."""
    return f"{shared_dir(spark).rstrip('/')}/outputs/{name}-{uuid.uuid4().hex[:12]}"
