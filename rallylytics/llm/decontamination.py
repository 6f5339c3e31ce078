"""Find passages of benchmark questions and answers inside training texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, isqrt
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyarrow import parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, field, open_folder, packed, stored, unpacked
from rallylytics.session import fresh_path, shared_dir

#: Bytes of UTF-8 text: ASCII letters in lower case, digits and all of non-ASCII stay; the rest parts words.
WORD_BYTES = bytes(
    b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Bytes of the automaton for each word of a window, and the parts into which windows are dealt by hash.
WORD_COST, SHARES = 90, 4096
FOUND = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def windows(text: str | None, length: int) -> set[str]:
    """Every run of ``length`` words, parted by spaces; a shorter text is one window, a text without words none."""
    words = [word.decode("utf-8", "surrogatepass") for word in words_of(text or "")]
    return {" ".join(words[i : i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()


class Finder(NamedTuple):
    """One automaton for many windows, over two letters for each known word: small alphabets keep its nodes cheap."""

    letters: dict[bytes, str]
    built: ahocorasick.Automaton


def finder(found: Iterable[tuple[str, list[str]]]) -> Finder:
    """The automaton of windows and the items that hold them."""
    patterns = [(window.encode("utf-8", "surrogatepass").split(), items) for window, items in found]
    vocabulary = sorted({word for words, _ in patterns for word in words})
    base = isqrt(len(vocabulary)) + 1
    letters = {word: chr(0x100 + i // base) + chr(0x10000 + i % base) for i, word in enumerate(vocabulary)}
    built = ahocorasick.Automaton()
    for words, items in patterns:
        built.add_word("".join(letters[word] for word in words), (len(words), items))
    if patterns:
        built.make_automaton()
    return Finder(letters, built)


def find_in_text(known: Finder, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
    """The number of words, the character spans of the words that are hit, and the items found."""
    words = words_of(text or "")
    if not words or not len(known.built):
        return len(words), [], []
    matches = [(at // 2, *found) for at, found in known.built.iter("".join([known.letters.get(word, "  ") for word in words]))]
    if not matches:
        return len(words), [], []
    hit = sorted({i for last, n, _ in matches for i in range(last - n + 1, last + 1)})
    raw = text.encode("utf-8", "surrogatepass")
    plain, spans, byte_at, char_at, at = raw.translate(WORD_BYTES), [], 0, 0, 0
    wanted = set(hit)
    for i, word in enumerate(words):
        start = plain.index(word, at)
        at = start + len(word)
        if i in wanted:
            char_at += len(raw[byte_at:start].decode("utf-8", "surrogatepass"))
            end = char_at + len(raw[start:at].decode("utf-8", "surrogatepass"))
            spans.append((char_at, end))
            byte_at, char_at = at, end
    return len(words), spans, sorted({item for *_, items in matches for item in items})


def _scan(folder: str, first: int, last: int, text: Column) -> Column:
    """The column FOUND of a text column. Each task builds the automaton from the windows stored in ``folder``."""

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        stored_windows = parquet.read_table(path, filesystem=store, filters=[("share", ">=", first), ("share", "<", last)])
        known = finder(zip(stored_windows["window"].to_pylist(), stored_windows["items"].to_pylist()))
        for texts in batches:
            yield pd.DataFrame([find_in_text(known, t) for t in texts], columns=["n_words", "hits", "items"])

    return scan(text)


def store_windows(benchmark: DataFrame, item_col: str, text_col: str, length: int) -> str:
    """The folder with every distinct window, its items, and ``share``, a number below SHARES for cutting the table."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(window, item) for item, text in zip(batch["item"], batch["text"]) for window in windows(text, length)]
            yield pd.DataFrame(rows, columns=["window", "item"])

    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).alias("text")).where("item IS NOT NULL")
    found = items.mapInPandas(cut, "window string, item string").groupBy("window").agg(F.sort_array(F.collect_set("item")).alias("items"))
    folder = fresh_path(f"{shared_dir(benchmark.sparkSession)}/corpus", "benchmark-windows")
    found.withColumn("share", F.pmod(F.xxhash64("window"), F.lit(SHARES))).write.parquet(folder)
    return folder


def mark_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", length: int = 10, most_bytes: int = 128 << 20,
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` (character spans of hit words) and ``items`` (ids found, as strings).

    A word is hit when it lies in an occurrence of ``length`` consecutive words of an
    item, or of a whole item that is shorter. Case and punctuation do not matter. An
    Aho-Corasick automaton finds all windows in one pass over each text. Spark cuts the items into
    windows, and each task builds the automaton from them, about ``most_bytes`` large (measured:
    900 bytes for a window of ten words); windows beyond that are searched in further passes. A
    null text has no words and no hits; items without an id or without words are never found.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    folder = store_windows(benchmark, item_col, item_text_col, length)
    passes = min(SHARES, max(1, ceil(spark.read.parquet(folder).count() * length * WORD_COST / most_bytes)))
    cuts = [i * SHARES // passes for i in range(passes + 1)]
    rows = packed(docs).withColumn("found", _scan(folder, cuts[0], cuts[1], field(text_col)))
    for first, last in zip(cuts[1:], cuts[2:]):
        rows = stored(rows, "benchmark-scan").withColumn("new", _scan(folder, first, last, field(text_col)))
        rows = rows.withColumn("found", F.struct(
            F.col("found.n_words").alias("n_words"),
            F.array_sort(F.array_union("found.hits", "new.hits")).alias("hits"),
            F.array_sort(F.array_union("found.items", "new.items")).alias("items"))).drop("new")
    return unpacked(rows, {name: F.col("found")[name] for name in ("n_words", "hits", "items")})
