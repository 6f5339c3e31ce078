"""Storing job results as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rallylytics.session import fresh_path, output_root


def write_table(
    df: DataFrame,
    name: str,
    partition_by: tuple[str, ...] = (),
    sort_by: tuple[str, ...] = (),
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back: ``path``, or one under the output root.

    ``sort_by`` orders rows within each written file, so Parquet row-group
    statistics let readers that filter on those columns skip most of a file.
    """
    spark = df.sparkSession
    path = path or fresh_path(output_root(spark), name)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)
