"""Session settings and shared storage locations.

Every job runs with the session time zone pinned to UTC, because the platform stores
instants in UTC and naive values mean UTC.  Jobs that persist results write under a
*work root*: the folder named by ``quarry.work.dir`` if set, else a ``quarry`` folder
inside the cluster's ``spark.checkpoint.dir``.  Only when neither is configured (a
local test session) does the library create a private folder and register it as the
checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_CONF = "quarry.work.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "quarry") -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, Arrow, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on to an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    # Streaming state lives on disk, so the keys a job remembers don't have to fit an executor's heap.
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
        current = sc.getCheckpointDir()
    return current


def work_root(spark: SparkSession) -> str:
    """Root folder for tables the jobs write."""
    configured = spark.conf.get(_WORK_CONF, None)
    if configured:
        return configured.rstrip("/")
    root = checkpoint_dir(spark).rstrip("/")
    # Spark appends a random child folder to the checkpoint dir; keep outputs beside it.
    base = os.path.dirname(root) if os.path.basename(root).count("-") >= 4 else root
    return f"{base}/quarry"


def new_output(spark: SparkSession, job: str, part: str) -> str:
    """A fresh, never reused location for one output of one job run."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}/{part}"


def job_state(spark: SparkSession, job: str, source: str, version: str = "") -> str:
    """The folder in which a streaming job over one version of a source keeps its results and progress.

    It is the same on every call, so a job that is started again resumes where it stopped.
    """
    key = source.rstrip("/") + (f"\n{version}" if version else "")
    return f"{work_root(spark)}/{job}/{hashlib.sha256(key.encode()).hexdigest()[:24]}"
