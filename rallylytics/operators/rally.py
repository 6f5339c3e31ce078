"""Rallies within an ordered play log.

A rally runs from the record after the previous point record through the next
point record. Records after the last point belong to an unfinished rally.
Windows are partitioned by the log key (a live match or an archived file), so a
partition holds one bounded log and every window here reuses the same
partitioning: ``(log, rally_id)`` windows need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rally_ids(records: DataFrame, log_key: str, is_point: Column) -> DataFrame:
    """Add ``rally_id`` = 1 + the number of point records earlier in the same log."""
    before = (
        Window.partitionBy(log_key).orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    )
    earlier_points = F.sum(F.when(is_point, F.lit(1)).otherwise(F.lit(0))).over(before)
    return records.withColumn("rally_id", (F.coalesce(earlier_points, F.lit(0)) + 1).cast("int"))


def rally_window(log_key: str) -> Window:
    return (
        Window.partitionBy(log_key, "rally_id")
        .orderBy("line_no")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def first_in_rally(value: Column, where: Column, log_key: str) -> Column:
    """``value`` of the first record of the rally satisfying ``where`` (null if none)."""
    return F.first(F.when(where, value), ignorenulls=True).over(rally_window(log_key))
