"""Keep stored archive facts current from load to load, each match counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.operators.archive import ARCHIVE_FACT_COLUMNS, archive_facts
from rallylytics.plans.storage import write_table
from rallylytics.session import fresh_path, output_root
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables

MATCH = ["match_id", "match_date"]


def latest_versions(facts: DataFrame) -> DataFrame:
    """Only the facts of the file uploaded last for each match (number and date); on a tie the last file name.

    Facts of an unknown match stay. One row per match is joined back, and a match has few files.
    """
    versions = facts.where(F.col("match_id").isNotNull() & F.col("match_date").isNotNull())
    latest = versions.groupBy(*MATCH).agg(F.max(F.struct("modified_at", "source_file")).alias("_latest"))
    joined = facts.join(latest, MATCH, "left")
    return joined.where(F.col("_latest").isNull() | (F.col("_latest.source_file") == F.col("source_file"))).select(*facts.columns)


def _on(dates: Sequence) -> Column:
    known = F.col("match_date").isin([d for d in dates if d is not None])
    return known | F.col("match_date").isNull() if None in dates else known


def refresh_archive_facts(uploads: DataFrame, aliases: DataFrame | None, path: str) -> None:
    """Add a load of match files to the facts stored in ``path``, by match date.

    Only the dates that the load's files touch are read and rewritten. A match uploaded again
    replaces its earlier version, and an older version that arrives late changes nothing, so
    the result does not depend on how the files are split into loads, and a load can be
    repeated. The new state of the touched dates is complete in shared storage before the first
    old one is replaced. A changed file comes under a new name.
    """
    spark = uploads.sparkSession
    facts = archive_facts(st.lines(st.by_file(uploads)), aliases)
    new = write_table(facts.join(uploads.select("source_file", "modified_at"), "source_file"), "loaded_facts")
    dates = [r["match_date"] for r in new.select("match_date").distinct().collect()]  # no more than the calendar has
    merged = new
    if _exists(spark, path):
        stored = spark.read.schema(new.schema).parquet(path).where(_on(dates))
        merged = stored.join(new.select("source_file").distinct(), "source_file", "left_anti").unionByName(new)
    merged = write_table(latest_versions(merged), "refreshed_facts")
    by_date = merged.hint("rebalance", "match_date").sortWithinPartitions("match_date", "team", "source_file")
    by_date.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("match_date").parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def read_refreshed_facts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).withColumn("match_date", F.col("match_date").cast("date")).select(*ARCHIVE_FACT_COLUMNS)


def refresh_archive_facts_job(
    spark: SparkSession, tables_dir: str, path: str | None = None, cuts: Sequence[str] = ("2025-09-01",)
) -> DataFrame:
    """Load all uploads in the order they came, in loads cut at the given times (UTC), and return the stored facts."""
    uploads, aliases = tables.scout_files(spark, tables_dir), tables.player_aliases(spark, tables_dir)
    path = path or fresh_path(output_root(spark), "current_archive_facts")
    for start, end in zip([None, *cuts], [*cuts, None]):
        after = F.lit(True) if start is None else F.col("modified_at") >= F.lit(start).cast("timestamp")
        before = F.lit(True) if end is None else F.col("modified_at") < F.lit(end).cast("timestamp")
        refresh_archive_facts(uploads.where(after & before), aliases, path)
    return read_refreshed_facts(spark, path)
