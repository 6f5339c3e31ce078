"""Deal a corpus out to shards of nearly equal size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.llm.common import field, packed, stored, unpacked


def sampled_splitters(rows: DataFrame, samples: int, ranges: int) -> list[int]:
    """At most ``ranges - 1`` values of ``key`` that cut the rows into ranges of about equal total ``size``.

    Each row is drawn with a chance in proportion to its size, so that about ``samples``
    keys come to the driver, whatever the size of the corpus. The hash ``draw`` decides, and
    a task that runs again draws the same rows.
    """
    total = rows.agg(F.sum("size")).first()[0] or 1
    uniform = F.pmod(F.col("draw"), F.lit(2**52)) / F.lit(float(2**52))
    keys = sorted(r["key"] for r in rows.where(uniform * total < F.col("size") * samples).select("key").collect())
    return sorted({keys[i * len(keys) // ranges] for i in range(1, ranges)}) if keys else []


def range_of(key: Column, splitters: list, first: int = 0) -> Column:
    """The number of the range a key lies in, found by halving the splitters."""
    if not splitters:
        return F.lit(first)
    mid = len(splitters) // 2
    return F.when(key < F.lit(splitters[mid]), range_of(key, splitters[:mid], first)).otherwise(
        range_of(key, splitters[mid + 1:], first + mid + 1))


def assign_shards(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16,
    ranges_per_shard: int = 16, samples: int = 8192,
) -> DataFrame:
    """``docs`` with ``size``, ``shard`` and ``slot``, the place in the shard, gapless from 0.

    Size is the UTF-8 length of the text plus 1 (null: 1). Rows are ordered by a hash
    of their text, so that equal texts are neighbours and end up in one shard except
    where a boundary between shards falls among them. Sampled splitters cut this order
    into ranges; a range that turns out overfull, say by one text that fills a third of
    the corpus, is subdivided by a hash of the id. Running totals within the ranges,
    put on top of the totals of the ranges before, then say exactly where each row
    lies, and every shard takes an equal part of the bytes: two shards differ by one
    row's size at most. An empty table gives an empty result. Fully repeated rows
    are interchangeable.
    """
    rows = packed(docs).select(
        "*", F.xxhash64(field(text_col)).alias("key"), F.xxhash64(field(id_col), field(text_col)).alias("draw"),
        (F.coalesce(F.octet_length(field(text_col)), F.lit(0)) + 1).cast("long").alias("size"))
    sizes = stored(rows.select("key", "draw", "size"), "document-sizes")
    splitters = sampled_splitters(sizes, samples, shards * ranges_per_shard)
    in_range = range_of(F.col("key"), splitters)
    everything = Window.partitionBy()
    fair = F.sum("bytes").over(everything) / (shards * ranges_per_shard)
    pieces = stored(sizes.groupBy(in_range.alias("range")).agg(F.sum("size").alias("bytes")).select(
        "range", F.greatest(F.lit(1), F.ceil(F.col("bytes") / (2 * fair))).alias("pieces")), "pieces-of-ranges")

    part = ["range", "piece"]

    def divided(table: DataFrame) -> DataFrame:
        return table.withColumn("range", in_range).join(F.broadcast(pieces), "range").withColumn(
            "piece", F.pmod(F.xxhash64("draw"), F.col("pieces")))

    before = Window.orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        divided(sizes).groupBy(*part).agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
            *part, F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(everything).alias("all_bytes")), "range-starts")
    within = Window.partitionBy(*part).orderBy("key", "draw")

    def placed(table: DataFrame) -> DataFrame:
        return divided(table).join(F.broadcast(starts), part).select(
            "*", (F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
                  + F.col("bytes_before")).alias("byte_at"),
            (F.row_number().over(within) - 1 + F.col("rows_before")).alias("row_at"),
        ).withColumn("shard", F.expr(f"int(byte_at * {shards} div all_bytes)"))

    first = placed(sizes).groupBy("shard").agg(F.min("row_at").alias("first"))
    return unpacked(placed(rows).join(F.broadcast(first), "shard"), {
        "size": F.col("size"), "shard": F.col("shard"), "slot": F.col("row_at") - F.col("first")})
