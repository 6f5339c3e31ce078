"""How match files are dealt to tasks before their lines are parsed."""

from __future__ import annotations

from pyspark.sql import functions as F

from rallylytics.sources.scout_text import FILES_PER_TASK, by_file


def test_no_task_parses_more_files_in_a_larger_archive(spark):
    uploads = spark.range(40 * FILES_PER_TASK).select(
        F.concat(F.lit("match "), "id").alias("source_file"), F.lit("[3SCOUT]\n").alias("value"))
    dealt = by_file(uploads).select("source_file", F.spark_partition_id().alias("task"))
    sizes = [row["count"] for row in dealt.groupBy("task").count().collect()]
    assert sum(sizes) == 40 * FILES_PER_TASK
    assert max(sizes) < 2 * FILES_PER_TASK


def test_no_files_give_no_lines(spark):
    assert by_file(spark.createDataFrame([], "source_file string, value string")).count() == 0
