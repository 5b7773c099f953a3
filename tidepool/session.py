"""Session construction and shared-storage locations.

Jobs that must cut lineage or keep state (stream checkpoints, published
snapshots) write under the folder named by ``spark.checkpoint.dir``.  On a
cluster that folder is shared storage, and the session owner must set it.  A
session on one machine may leave it unset; :func:`work_root` then chooses a
folder under the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "tidepool", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, snapshots and job outputs."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # spark.checkpoint.dir is fixed when the context starts, so the
        # fallback is recorded on the context, where later calls find it
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tidepool_checkpoints"
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/tidepool/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new folder and read from it, so that plans which
    use them more than once compute them once."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """The rows computed once and kept in the checkpoint folder, apart from
    the files they were read from.  Executors may be lost, and nothing stays
    cached."""
    work_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept = cached.checkpoint(eager=True)
    cached.unpersist()
    return kept
