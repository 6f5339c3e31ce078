"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all documents that the one before kept, and its result is written
before the next begins, so a failed run can go on from the last stage written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.llm import decontamination, language_id, line_dedup, ngram_jaccard_join, sequence_packing
from rallylytics.llm.common import stored
from rallylytics.llm.jobs import read, tokenizer_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(kept: DataFrame) -> DataFrame:
    """The columns of ``documents``, with the length of the text as it is now."""
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without any letter; ``lang`` becomes the language that the text is written in."""
    found = language_id.identify_language(docs, language_id.fit(docs, "text", "lang"))
    known = found.where(F.col("lang_pred") != language_id.UNKNOWN)
    return documents(known.withColumn("lang", F.col("lang_pred")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share, and documents of which only blanks are left."""
    kept = line_dedup.drop_repeated_lines(docs)
    return documents(kept.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that are nearly the same, keep the one with the smallest id."""
    linked = ngram_jaccard_join.link_similar(docs)
    return documents(linked.where(F.col("component_id").eqNullSafe(F.col("doc_id"))))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten or more words in a row of a benchmark item, or a whole short item."""
    marked = decontamination.mark_benchmark_passages(docs, read(spark, folder, "benchmark"))
    return documents(marked.where(F.size("hits") == 0))


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in pieces, each with its place in a sequence of 1024 tokens."""
    pieces = sequence_packing.token_pieces(docs.select("doc_id", "text"), tokenizer_path()).drop("text")
    return sequence_packing.pack(pieces)


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark passages", without_benchmark_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
