"""Session helpers: recommended settings and the shared working folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # skip capturing Python call sites on every DataFrame call (one JVM round trip each)
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chargebase", **conf: str) -> SparkSession:
    """Create (or reuse) a session with UTC time, ANSI casts and adaptive execution."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir).

    Jobs write intermediate tables and streaming checkpoints below it, so executors on any
    machine can read them back. Only a session whose executors run inside its own process
    (master ``local`` or ``local[n]``) may leave it unset: it gets a new temporary folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^]]*\])?", context.master):
            raise ValueError(
                "spark.checkpoint.dir is not set; point it at a shared folder (for example on the "
                "cluster's distributed file system) before running jobs that materialise tables"
            )
        root = tempfile.mkdtemp(prefix="chargebase-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so lost executors can't lose it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet in a fresh shared folder, and read from there."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_folder(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under ``base`` or the checkpoint root."""
    root = (base or checkpoint_root(spark)).rstrip("/")
    return f"{root}/chargebase/{job}/{uuid.uuid4().hex}"
