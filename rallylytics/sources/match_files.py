"""Read match files straight from storage.

Scouting programs export one text file per match. ``read_match_files`` turns a
folder (or glob) of such files into the same rows the uploads table holds:
``source_file, modified_at, value``, one row per file with its whole text, so
every archive job runs on files in place as well as on the uploads table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_PATTERN = "*dvw"


def read_match_files(spark: SparkSession, path: str, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per file of the folder ``path``, without its subfolders, whose name matches ``pattern``.

    Files are read whole (``wholetext``), so a file is never split between tasks;
    the name and modification time come from the file metadata. The name is the
    last path segment, decoded (spaces, ``&`` and brackets occur in names; a ``+`` is itself).
    """
    files = (
        spark.read.text(path, wholetext=True, pathGlobFilter=pattern)
        .select(
            "value",
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
        )
    )
    name = F.url_decode(F.replace(F.element_at(F.split(F.col("_path"), "/"), -1), F.lit("+"), F.lit("%2B")))
    return files.select(name.alias("source_file"), "modified_at", "value")
