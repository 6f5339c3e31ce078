"""Per-micro-batch tables written by the streaming jobs, and their current views.

Every micro-batch writes its rows to a new folder ``<root>/batch_id=<k>/attempt=<id>``.
Nothing is ever overwritten or deleted: if a batch is replayed after a failure,
its second attempt lands beside the first and holds the same rows, so readers
drop exact duplicates within a batch. Readers keep, for each key, the rows of
the most recent batch that touched it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def append_batch(df: DataFrame, root: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> str:
    """Write one micro-batch's rows to a new attempt folder of ``batch_id``."""
    path = f"{root}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_by_day(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's rows as ``<root>/day=<day>/batch_id=<k>/attempt=<id>``.

    Day-first folders let a later batch list and read only the days it needs.
    Append mode only adds new folders; nothing is replaced.
    """
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .withColumn("attempt", F.lit(f"a{uuid.uuid4().hex}"))
        .write.mode("append")
        .partitionBy("day", "batch_id", "attempt")
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, subfolders: list[str] | None = None) -> DataFrame | None:
    """Rows written under ``root`` (only ``subfolders`` of it, if given) with their
    ``batch_id``; None before the first batch."""
    paths = [f"{root}/{sub}" for sub in subfolders] if subfolders is not None else [root]
    try:
        return spark.read.option("basePath", root).parquet(*paths)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or no file in it yet
            return None
        raise


def latest_per_key(rows: DataFrame, touched: DataFrame, key: list[str], unique: list[str]) -> DataFrame:
    """Rows of the latest batch that touched each ``key``; duplicates from replays dropped.

    ``touched`` lists ``(*key, batch_id)`` for every batch that rewrote a key, so
    a key whose latest rewrite produced no rows correctly has none.
    """
    latest = touched.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    current = rows.join(latest, [*key, "batch_id"], "left_semi")
    return current.drop("attempt").dropDuplicates(unique).drop("batch_id")
