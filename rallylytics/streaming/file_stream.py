"""Ingest newly uploaded match files incrementally.

Uploads (rows of ``source_file, modified_at, value``) arrive as Parquet files in
a landing folder and are read with Structured Streaming, a few at a time. Each
micro-batch, in ``foreachBatch``, drops file names already ingested by an earlier
batch, parses every new file whole with the same operators as the batch load,
and appends its fact rows partitioned by match year. A replayed batch sees the
same names as new again (only earlier batches count as seen) and writes the same
rows, which readers collapse; so a stop and restart neither loses nor doubles files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.operators.archive import ARCHIVE_FACT_COLUMNS, archive_facts
from rallylytics.sources import scout_text as st
from rallylytics.streaming.batches import append_batch, read_batches

# Schema of an uploaded match file.
SCOUT_FILES_SCHEMA = "source_file string, modified_at timestamp, value string"


def read_upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Uploaded match files as a stream of Parquet files dropped into ``landing_dir``."""
    return (
        spark.readStream.schema(SCOUT_FILES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
        .select("source_file", "modified_at", "value")
    )


class ArchiveFileAppends:
    """``foreachBatch`` handler: parse files not seen before and append their facts."""

    def __init__(self, state_dir: str, aliases: DataFrame | None):
        self.state_dir = state_dir.rstrip("/")
        self.aliases = aliases

    @property
    def seen_dir(self) -> str:
        return f"{self.state_dir}/seen"

    @property
    def facts_dir(self) -> str:
        return f"{self.state_dir}/facts"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first_upload = batch.groupBy("source_file").agg(
            F.min_by(F.struct("modified_at", "value"), F.col("modified_at")).alias("u")
        ).select("source_file", "u.modified_at", "u.value")
        seen = read_batches(spark, self.seen_dir)
        if seen is not None:
            earlier = seen.where(F.col("batch_id") < batch_id).select("source_file")
            first_upload = first_upload.join(earlier, "source_file", "left_anti")
        new_files = spark.read.parquet(append_batch(first_upload, f"{self.state_dir}/incoming", batch_id))
        append_batch(new_files.select("source_file"), self.seen_dir, batch_id)
        facts = archive_facts(st.lines(st.by_file(new_files)), self.aliases)
        append_batch(facts, self.facts_dir, batch_id, ("match_year",))

    def current(self, spark: SparkSession) -> DataFrame | None:
        """The ingested facts: one row per ``(source_file, line_no)``."""
        facts = read_batches(spark, self.facts_dir)
        if facts is None:
            return None
        return facts.dropDuplicates(["source_file", "line_no"]).select(*ARCHIVE_FACT_COLUMNS)
