"""Drop lines that many documents repeat: menus, notices, signatures."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import field, packed, stored, unpacked

BLANKS = " \t\n\x0b\x0c\r"
#: A line that very many documents hold is looked up by so many tasks.
SHARES = 32


def line_key(line: Column) -> Column:
    """The form in which lines are compared: no blanks at the ends, ASCII letters in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with repeated lines removed from the text, plus ``n_lines`` and ``n_dropped``.

    A line counts as repeated when its key has at least ``min_chars`` characters and
    occurs in at least ``min_docs`` documents. Only the document with the largest id
    keeps it. The other lines stay, in order. Each line travels as a hash with its
    position; the text itself is moved once, to meet the positions it loses.

    A null text counts as one empty line and stays null when nothing is dropped.
    Documents without an id are not counted and lose every repeated line. Rows that
    share an id count as one document, and each row keeps its own text.
    """
    rows = packed(docs).select("*", F.split(F.coalesce(field(text_col), F.lit("")), "\n", -1).alias("lines"))
    who = F.struct(field(id_col).alias("id"), F.xxhash64(field(text_col)).alias("text"))
    rows = rows.withColumn("who", F.xxhash64(who.cast("struct<id:string,text:bigint>")))
    lines = stored(
        rows.select("who", field(id_col).alias("id"), F.posexplode("lines").alias("at", "line"))
        .where(F.length("line") >= min_chars)
        .select("who", "id", "at", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_chars)
        .select("who", "id", "at", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(7), "key").alias("k2")),
        "lines",
    )
    repeated = (lines.groupBy("k1", "k2").agg(F.countDistinct("id").alias("n"), F.max("id").alias("keeper"))
                .where(F.col("n") >= min_docs)
                .withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))))
    lost = (lines.withColumn("share", F.pmod("who", F.lit(SHARES)).cast("int")).join(repeated, ["k1", "k2", "share"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
            .groupBy("who").agg(F.collect_set("at").alias("lost")))
    kept = rows.join(lost, "who", "left").withColumn(
        "stay", F.when(F.col("lost").isNotNull(),
                       F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("lost"))))
    text = F.when(F.col("stay").isNull(), field(text_col)).otherwise(
        F.array_join(F.transform("stay", lambda i: F.get(F.col("lines"), i)), "\n"))
    return unpacked(kept, {
        text_col: text,
        "n_lines": F.size("lines").cast("long"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    })
