"""Helpers shared by the corpus operations."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.session import fresh_path, shared_dir

OWN = "input column "
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def bound_batches(spark: SparkSession) -> None:
    """Limit the text handed to a Python worker at once, unless the session already does.

    Spark bounds a batch by rows only; ten thousand long texts would not fit.
    """
    if int(spark.conf.get(BATCH_BYTES_CONF, str(2**31 - 1))) > BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    What follows starts from these files: they are not computed again when the
    result is used twice, and they survive a lost executor.
    """
    spark = df.sparkSession
    path = fresh_path(f"{shared_dir(spark)}/corpus", name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system (local, HDFS or an object store) and the path in it that a URI names."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def packed(df: DataFrame) -> DataFrame:
    """``df`` with its columns renamed, so that none can clash with helper columns."""
    return df.select(*[F.col(f"`{c}`").alias(f"{OWN}{c}") for c in df.columns])


def field(name: str) -> Column:
    """A column of the input inside ``packed``."""
    return F.col(f"`{OWN}{name}`")


def unpacked(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """The columns of ``packed`` under their names again, and ``results``; a result replaces a column of its name."""
    taken = {name.lower() for name in results}
    own = [c.removeprefix(OWN) for c in df.columns if c.startswith(OWN)]
    return df.select(*[field(c).alias(c) for c in own if c.lower() not in taken], *[v.alias(k) for k, v in results.items()])
