"""Tell the language of a text from its letters: naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, field, packed, unpacked

BUCKETS = 1 << 16
AT_ONCE = 500_000
UNKNOWN = "und"


@cache
def letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of all 3-grams of all texts in a row, where each text begins, and which texts have letters.

    Upper case is folded, and whatever is not a letter counts as a space. Each text
    stands between two spaces, so that its first and last letters have 3-grams too.
    """
    joined = "".join(f"  {t.lower()} " for t in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t.lower()) + 3 for t in texts], np.int64)
    starts = np.cumsum(lengths) - lengths
    known = letters()[points]
    points = np.where(known, points, np.uint32(32))
    mixed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    mixed = np.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x27D4EB2F) >> np.uint32(16), [0, 0])
    mixed[(starts + lengths - 2)] = mixed[(starts + lengths - 1)] = BUCKETS  # would reach into the next text
    return mixed.astype(np.int64), starts, np.logical_or.reduceat(known, starts)


def portions(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Whole texts, cut where they are long, with their numbers: about ``AT_ONCE`` characters at a time."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text or "")), AT_ONCE):
            owners.append(i)
            parts.append((text or "")[at : at + AT_ONCE])
            size += len(parts[-1])
            if size >= AT_ONCE:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


class LanguageModel:
    """``languages`` and, for each, their log-probabilities (the last is for no 3-gram)."""

    def __init__(self, languages: list[str], counts: np.ndarray, rows: np.ndarray, smoothing: float = 0.5):
        smoothed = counts + smoothing
        logs = np.log(smoothed / smoothed.sum(1, keepdims=True))
        self.languages = languages
        self.columns = np.hstack([logs, np.zeros((len(languages), 1))]).astype(np.float32)
        self.prior = np.log(rows / rows.sum())

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        if not texts or not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        logs, lettered = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), bool)
        for owners, parts in portions(texts):
            buckets, starts, known = ngram_buckets(parts)
            sums = [np.add.reduceat(column[buckets], starts, dtype=np.float64) for column in self.columns]
            np.add.at(logs, owners, np.stack(sums, 1))
            np.logical_or.at(lettered, owners, known)
        logs += self.prior
        odds = np.exp(logs - logs.max(1, keepdims=True))
        best = logs.argmax(1)
        score = np.where(lettered, 1 / odds.sum(1), 0.0)
        return [self.languages[i] if k else UNKNOWN for i, k in zip(best, lettered)], score


def fit(labelled: DataFrame, text_col: str, lang_col: str, id_col: str = "doc_id", most_rows: int = 4000) -> LanguageModel:
    """Count the 3-grams of each language over at most about ``most_rows`` of its texts.

    The rows are drawn by a hash of id and text, so the model is the same on every run, and
    copies of a common text are drawn one by one.
    Rows without text or language teach nothing; each task sends one count per bucket
    and language.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"),
                           F.xxhash64(id_col, text_col).alias("draw")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros(0))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, most_rows / sizes[lang]))])
    drawn = rows.where(F.pmod("draw", F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for _, parts in portions(list(texts)):
                    found[languages.index(lang)] += np.bincount(ngram_buckets(parts)[0], minlength=BUCKETS + 1)
        row, bucket = np.nonzero(found[:, :BUCKETS])
        yield pd.DataFrame({"row": row, "bucket": bucket, "n": found[row, bucket]})

    counts = np.zeros((len(languages), BUCKETS))
    table = drawn.mapInPandas(count, "row long, bucket long, n long").groupBy("row", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts[table["row"], table["bucket"]] = table["n"]
    return LanguageModel(languages, counts, np.array([sizes[lang] for lang in languages], float))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language given the text.

    A text that is null or has no letter gets ``und`` and score 0, as does every text
    when nothing was learned. Whole texts are scored.
    """
    bound_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        lang, score = sent.value.predict(list(texts))
        return pd.DataFrame({"lang": lang, "score": score})

    rows = packed(docs).withColumn("found", predict(field(text_col)))
    return unpacked(rows, {"lang_pred": F.col("found.lang"), "score": F.col("found.score")})
