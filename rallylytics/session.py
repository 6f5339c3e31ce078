"""Spark session helpers and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.rallylytics.output.dir"


def build_session(
    app_name: str = "rallylytics",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    AQE stays on so shuffle partitions are coalesced and skewed joins split at
    run time; the UI is off because the jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Lineage cuts, stream checkpoints and job outputs live below it, so every
    executor can reach them. The setting comes from the session. Only a local
    session (one machine, where a scratch folder is shared by definition) gets a
    fresh scratch folder when none is set; a cluster session without it fails.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
    if not directory and spark.sparkContext.master.startswith("local"):
        directory = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(directory)
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return directory.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: ``spark.rallylytics.output.dir`` or the shared folder."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return (configured or os.path.join(shared_dir(spark), "rallylytics-tables")).rstrip("/")


def fresh_path(root: str, name: str) -> str:
    """A new, unused folder name below ``root`` for one run of a job."""
    return f"{root}/{name}/run-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives executor loss)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
