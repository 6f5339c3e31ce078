"""Turn a conversation of several people into one training example for each of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.llm.common import stored


def _plain(text: Column) -> Column:
    """A text in which no mark of the format is left whole."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _say(role: Column, name: Column, text: Column) -> tuple[Column, Column]:
    """The opening and the content of one message. A name stays on its line: control characters become spaces."""
    shown = _plain(F.regexp_replace(name, r"[\p{Cntrl}\u2028\u2029]+", " "))
    opening = F.concat(F.lit("<|im_start|>"), role, F.coalesce(F.concat(F.lit(" name="), shown), F.lit("")), F.lit("\n"))
    return opening, F.concat(_plain(F.coalesce(text, F.lit(""))), F.lit("<|im_end|>"))


def _in_parts(said: DataFrame, turns_per_part: int, chars_per_part: int) -> DataFrame:
    """``conv, part, dialogue``: the turns of each conversation in order, cut by their count and length.

    Turns are sorted into ranges over all conversations, so that a long conversation is
    spread over many tasks; the totals of its ranges before say where each turn stands.
    """
    start = F.substring("said.text", 1, 64)  # sorts like the text, and keeps the sampled bounds of the ranges small
    dealt = stored(said.repartitionByRange("conv", "said.turn", "said.speaker", start).withColumn("range", F.spark_partition_id()), "turns")
    size = F.coalesce(F.length("said.text"), F.lit(0)).cast("long")
    before = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("conv", "range").agg(F.count("*").alias("n"), F.sum(size).alias("chars")).select(
        "conv", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("turns_before"),
        F.coalesce(F.sum("chars").over(before), F.lit(0)).alias("chars_before"))
    within = Window.partitionBy("conv", "range").orderBy("said")
    placed = dealt.select("*", (F.row_number().over(within) - 1).alias("turn_at"),
                          (F.sum(size).over(within.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("char_at")).join(starts, ["conv", "range"])
    part = (F.floor((F.col("turn_at") + F.col("turns_before")) / turns_per_part)
            + F.floor((F.col("char_at") + F.col("chars_before")) / chars_per_part))
    return placed.groupBy("conv", part.alias("part")).agg(F.array_sort(F.collect_list("said")).alias("dialogue"))


def rotate_perspectives(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
    text_col: str = "text", narrators: tuple[str, ...] = ("system",), turns_per_part: int = 512,
    chars_per_part: int = 1_000_000,
) -> DataFrame:
    """One row for each conversation and participant: the dialogue with that speaker as the assistant.

    Columns: the conversation's id, ``assistant``, ``part``, ``n_turns``, ``text``, ``train``.
    The others speak as users under their names. ``train`` holds the character spans of
    the assistant's own messages, end mark included: where a loss is to be taken.
    ``narrators`` set the scene for everyone and get no row of their own.

    Long conversations come in parts, so no row grows without bound: a part ends after
    ``turns_per_part`` turns at most, and with the turn that reaches ``chars_per_part``.
    Parts are numbered in order from 0; numbers may be left out. Each part begins with
    those of the narrators' opening turns that it does not hold itself: numbered turns before
    which no one else has one, the first ``turns_per_part`` of them; ``n_turns`` does not
    count them again. Exactly repeated turns count once; different texts of one turn stay,
    ordered by speaker and text. Turns without a speaker are said by an unnamed user, null
    texts are empty messages, turns without a number come first. Turns without a
    conversation, and conversations without a named participant, give no row.
    """
    said = turns.select(
        F.col(conversation_col).alias("conv"),
        F.struct(F.col(turn_col).alias("turn"), F.col(speaker_col).cast("string").alias("speaker"),
                 F.col(text_col).alias("text")).alias("said")).where("conv is not null").distinct()
    speakers = (said.select("conv", F.col("said.speaker").alias("assistant")).distinct()
                .where(F.col("assistant").isNotNull() & ~F.col("assistant").isin(*narrators)))
    parts = stored(_in_parts(said, turns_per_part, chars_per_part), "dialogues")

    def narrated(turn: Column) -> Column:
        return F.coalesce(turn["speaker"].isin(*narrators), F.lit(False))

    first_other = F.array_min(F.transform(F.filter("dialogue", lambda t: ~narrated(t)), lambda t: t["turn"]))
    long = parts.join(parts.where("part > 0").select("conv").distinct(), "conv", "left_semi")
    openings = long.join(long.groupBy("conv").agg(F.min(first_other).alias("first_other")), "conv").select("conv", F.explode(F.filter(
        "dialogue", lambda t: narrated(t) & F.coalesce(t["turn"] <= F.col("first_other"), t["turn"].isNotNull()))).alias("said"),
    ).groupBy("conv").agg(F.slice(F.array_sort(F.collect_list("said")), 1, turns_per_part).alias("opening"))
    cast = stored(speakers.join(openings, "conv", "left"), "participants")

    def add(done: Column, turn: Column) -> Column:
        own = turn["speaker"].eqNullSafe(F.col("assistant"))
        scene = narrated(turn)
        role = F.when(own, "assistant").when(scene, turn["speaker"]).otherwise("user")
        opening, content = _say(role, F.when(~own & ~scene, turn["speaker"]), turn["text"])
        start = F.length(done["text"]) + F.length(opening)
        span = F.struct(start.alias("start"), (start + F.length(content)).alias("end"))
        return F.struct(F.concat(done["text"], opening, content, F.lit("\n")).alias("text"),
                        F.when(own, F.concat(done["train"], F.array(span))).otherwise(done["train"]).alias("train"))

    empty = F.struct(F.lit("").alias("text"), F.array().cast("array<struct<start:int,end:int>>").alias("train"))
    shown = F.when(F.col("opening").isNull(), F.col("dialogue")).otherwise(F.concat(F.array_except("opening", "dialogue"), "dialogue"))
    return parts.join(cast, "conv").withColumn("example", F.aggregate(shown, empty, add)).select(
        F.col("conv").alias(conversation_col), "assistant", "part", F.size("dialogue").alias("n_turns"), "example.text", "example.train")
