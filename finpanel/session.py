"""Session helpers: a local session for development and lineage cuts.

On a cluster the session comes from the platform; ``materialize`` and
``scratch_dir`` read the shared checkpoint folder the cluster configures in
``spark.checkpoint.dir`` and never fall back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None, app: str = "finpanel") -> SparkSession:
    """A single-machine session for development, tests and timing runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is configured."""
    d = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "no checkpoint folder configured: set spark.checkpoint.dir to a shared folder")
    return d


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder for tables a job writes and re-reads."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a result that several later steps read.

    Writes a reliable checkpoint to the shared checkpoint folder, so a lost
    executor does not force recomputing the upstream reduction.  The
    checkpoint keeps the output partitioning, so per-company steps after it do
    not shuffle again.  Without a configured folder the plan is returned as is.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        spark.sparkContext.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
