"""Find stretches of text that repeat the same words over and over, and collapse them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, field, packed, unpacked

LEAST_WORDS, LEAST_REPEATS = 6, 4
#: Periods up to this length are found by comparing the text with itself at each distance.
SHORT_PERIODS = 8
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def sliding(least: np.ufunc, values: np.ndarray, width: int, fill: np.uint64) -> np.ndarray:
    """The least (or greatest) of ``width`` values from each place on; ``fill`` stands beyond the end.

    A window is the end of one block of ``width`` values and the start of the next, so two
    running minima, one in each direction, give all windows in linear time.
    """
    n = len(values)
    blocks = np.full((n // width + 2, width), fill)
    blocks.ravel()[:n] = values
    ahead = least.accumulate(blocks, axis=1).ravel()
    back = least.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(back[:n], ahead[width - 1 : n + width - 1])


def same_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many first elements of two arrays agree, looking no further than twice that."""
    done, step = 0, 64
    while done < min(len(a), len(b)):
        differ = a[done : done + step][: len(b) - done] != b[done : done + step][: len(a) - done]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return done


def minimizer_pairs(grams: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``places, distances`` of neighbouring equal minimizers with a distance in (scale/2, scale].

    ``grams`` are hashes of ``scale`` words each; a minimizer is the least of some window of
    scale/2 places. Inside a run, the window one period later has the same minimizer.
    """
    width, top = scale // 2, np.iinfo(np.uint64).max
    least = sliding(np.minimum, grams, width, top)
    before = np.concatenate([np.zeros(width - 1, np.uint64), least])
    places = np.flatnonzero(grams == sliding(np.maximum, before, width, np.uint64(0))[: len(grams)])
    order = places[np.argsort(grams[places], kind="stable")]
    gaps = np.diff(order)
    seeds = np.flatnonzero((grams[order[1:]] == grams[order[:-1]]) & (gaps > width) & (gaps <= scale))
    seeds = seeds[np.argsort(order[seeds])]
    return order[seeds], gaps[seeds]


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in an array of word numbers, by start, then period.

    A run is a stretch with smallest period p and at least ``repeats`` (4 or more) times p
    and ``least_words`` words that the words beside it do not continue. Equal grams as long as
    their distance or longer lie in a stretch that repeats twice at least, and such stretches
    of one scale overlap little, so extending them takes linear time for each scale.
    """
    n, found = len(words), {}
    for period in range(1, min(SHORT_PERIODS, n // repeats) + 1):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words[period:] == words[:-period], [0]]).astype(np.int8)))
        starts, lengths = edges[::2], edges[1::2] - edges[::2] + period
        long = lengths >= max(least_words, repeats * period)
        for run in zip(starts[long].tolist(), lengths[long].tolist()):
            found.setdefault(run, period)
    grams, scale = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while SHORT_PERIODS < n // repeats and scale < n // repeats:
        grams = mixed(grams[:-scale] * np.uint64(0xD6E8FEB86659FD93) + grams[scale:])
        scale *= 2
        if scale <= SHORT_PERIODS:
            continue
        reached: dict[int, int] = {}
        for at, period in zip(*map(np.ndarray.tolist, minimizer_pairs(grams, scale))):
            if at + period < reached.get(period, 0):
                continue
            end = at + period + same_length(words[at:], words[at + period :])
            start = at - same_length(words[:at][::-1], words[: at + period][::-1])
            reached[period] = end
            if end - start >= max(least_words, repeats * period):
                found.setdefault((start, end - start), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse_texts(texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], str]]:
    """The columns FOUND of each text. All texts are searched as one, with a number of its own between them."""
    split = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
    numbers: dict[bytes, int] = {}
    ends = np.cumsum([len(words) + 1 for words in split])
    joined = np.empty(ends[-1] if len(ends) else 0, np.int64)
    for i, (end, words) in enumerate(zip(ends, split)):
        joined[end - 1 - len(words) : end - 1] = [numbers.setdefault(w, len(numbers)) for w in words]
        joined[end - 1] = -1 - i
    joined[joined < 0] += len(numbers) + len(split) + len(joined)
    runs: list[list[tuple[int, int, int]]] = [[] for _ in split]
    for start, length, period in periodic_runs(joined):
        doc = int(np.searchsorted(ends, start, side="right"))
        runs[doc].append((start - int(ends[doc]) + len(split[doc]) + 1, length, period))
    for words, own in zip(split, runs):
        kept = np.ones(len(words), bool)
        for start, length, period in own:
            kept[start + period : start + length] = False
        left = words if not own else [words[i] for i in np.flatnonzero(kept)]
        yield len(words), own, b" ".join(left).decode("utf-8", "surrogatepass")


def collapse_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``runs`` (start, length and period in words) and ``collapsed``.

    A run repeats one phrase of words at least four times and has six words or more.
    ``collapsed`` is the text with only the first repeat of each run, its words parted
    by single spaces. Words are parted by ASCII blanks and compared exactly. Periods of
    any length are found: those up to eight words by direct comparison, longer ones from
    equal minimizers, a scale for each power of two. Null and empty texts have no words,
    no runs and an empty collapsed text. Each row stands for itself, so null or repeated
    ids do not matter.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf(FOUND)
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(collapse_texts(texts.tolist()), columns=["n_words", "runs", "collapsed"])

    rows = packed(docs).withColumn("found", find(field(text_col)))
    return unpacked(rows, {name: F.col("found")[name] for name in ("n_words", "runs", "collapsed")})
