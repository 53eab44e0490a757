"""Session construction and shared storage locations.

Jobs that persist results or cut lineage need a folder every executor can
reach.  The folder comes from ``spark.checkpoint.dir``; only a local-mode
session with no setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app: str = "incidentlab",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Session with the settings the library assumes: UTC wall clock, AQE on, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Taken from the session's ``spark.checkpoint.dir``.  When unset, only a
    local-mode session may fall back to a new private scratch folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    root = tempfile.mkdtemp(prefix="incidentlab-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root for one run of ``job``."""
    root = shared_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = os.path.join(root, "incidentlab", job, uuid.uuid4().hex[:12])
    return path


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder of a table that all runs add to; it lasts as long as the shared storage."""
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_root(spark)
    return f"{root.rstrip('/')}/incidentlab/tables/{table}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder (survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
