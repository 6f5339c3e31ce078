"""The corpus operations applied to the tables of a folder, one function a job.

Each takes the session and the folder that holds ``documents.parquet`` and the other
tables, and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rallylytics.llm import (
    balanced_shards,
    chat_perspectives,
    decontamination,
    embedding_neighbours,
    language_id,
    license_rules,
    license_scan,
    line_dedup,
    ngram_jaccard_join,
    quality_ranker,
    sequence_packing,
    warc_archive,
)
from rallylytics.llm.common import stored
from rallylytics.session import fresh_path, shared_dir

TOKENIZER_FILE = "byte_bpe_50k.json"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold_of(id_col: str, folds: int) -> Column:
    """A fixed part of 0 to ``folds`` - 1 for each id, for holding rows out of training."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four fifths of the ids."""
    docs = read(spark, folder, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(fold_of("doc_id", 5) == 0, F.lit(False)))
    model = quality_ranker.fit_table(docs, read(spark, folder, "labels").where(fold_of("doc_id", 5) != 0))
    scored = stored(quality_ranker.score_quality(docs, model).select("doc_id", "held_out", "score"), "quality-scores")
    return quality_ranker.mark_best(scored, 0.5, mark="better_half").select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "better_half")


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation once for each participant, with that one as the assistant."""
    return chat_perspectives.rotate_perspectives(read(spark, folder, "conversations"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word runs are 90 % equal or more."""
    linked = ngram_jaccard_join.link_similar(read(spark, folder, "documents").select("doc_id", "text"), words=3, percent=90)
    return linked.select("doc_id", "n_shingles", "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 1024 tokens."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    pieces = sequence_packing.token_pieces(docs, tokenizer_path()).drop("text")
    return sequence_packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    linked = embedding_neighbours.link_neighbours(read(spark, folder, "embeddings").select("vec_id", "embedding"))
    return linked.select("vec_id", "n_links", "component_id", "kept")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, equal ones once, and list what the archives hold."""
    pages = read(spark, folder, "pages")
    files = warc_archive.write_archives(pages, fresh_path(f"{shared_dir(spark)}/corpus", "warc"))
    kind = pages.schema["page_id"].dataType
    return warc_archive.read_archives(files, with_payload=False).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the ids."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(fold_of("doc_id", 3) == 1, F.lit(False)))
    model = language_id.fit(docs.where("not held_out"), "text", "lang")
    return language_id.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that five or more share, as a digest."""
    kept = line_dedup.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes."""
    dealt = balanced_shards.assign_shards(read(spark, folder, "documents").select("doc_id", "text"))
    return dealt.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    marked = decontamination.mark_benchmark_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return marked.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses of every document, and where it names one of the best known families."""
    families = license_rules.FAMILIES
    found = license_scan.scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    named = F.filter("signatures", lambda s: s["pattern"].isin(*[license_scan.bounded(rule) for rule in families]))
    labels = lambda signatures: F.array_distinct(F.transform(signatures, lambda s: s["label"]))
    found = found.withColumn("named", named).withColumn("counting", F.filter("signatures", lambda s: s["counts"]))
    return found.select(
        "doc_id", "n_words",
        F.aggregate("named", F.lit(0).cast("long"), lambda n, s: n + s["places"]).alias("n_base"),
        F.array_min(F.transform("named", lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform("named", lambda s: s["last_word"])).alias("last_word"),
        F.array_join(F.array_sort(labels(F.col("named"))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(labels(F.col("named")), labels(F.col("counting")))), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("counting", lambda s: s["confidence"])), F.lit(0.0)).alias("score"))
