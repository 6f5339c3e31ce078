"""Pack tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rallylytics.llm.common import bound_batches, field, packed, stored, unpacked

#: How byte-level BPE parts a text before it merges bytes.
PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MOST_CACHED = 200_000


def merge_ranks(path: str) -> dict[bytes, int] | None:
    """The byte strings of a byte-level BPE file by id, or None when its ids do not follow the order of merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    known = set(merged) | {model["vocab"][c] for c in byte_of}
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if i in known}


class CachedTokenizer:
    """The ids that ``tokenizers`` gives for a byte-level BPE file, looked up chunk by chunk.

    Such a tokenizer never joins the two sides of a single space between words, so a text
    can be encoded in chunks, each with the space before it, and most chunks repeat.
    New chunks are merged by ``tiktoken`` from the same file, which is several times
    faster. Texts with white space before a space, or with a special token, are encoded
    whole by ``tokenizers``, and so is every text when the file is of another kind.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        ranks = merge_ranks(path)
        self.merge = ranks and tiktoken.Encoding("chunks", pat_str=PARTS, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes | None] = {}

    def _learn(self, chunks: list[str]) -> None:
        if len(self.known) > MOST_CACHED:
            self.known.clear()
        for chunk in chunks:
            if chunk not in self.known:
                self.known[chunk] = None if chunk[-1:].isspace() else np.array(self.merge.encode_ordinary(chunk), "<u4").tobytes()

    def ids(self, text: str) -> np.ndarray:
        """The ids of a whole text, without special tokens added."""
        if self.merge and "\0" not in text and not any(s in text for s in self.special):
            chunks = text.replace(" ", "\0 ").split("\0")
            try:
                found = list(map(self.known.__getitem__, chunks))
            except KeyError:
                self._learn(chunks)
                found = list(map(self.known.__getitem__, chunks))
            if None not in found:
                return np.frombuffer(b"".join(found), "<u4")
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")


@cache
def tokenizer_of(path: str) -> CachedTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return CachedTokenizer(path)


def cut(ids: np.ndarray, end_id: int, capacity: int) -> list[tuple[int, int, int, bytes]]:
    """``piece, start, length, ids`` of a document's pieces; the first takes what is over whole pieces."""
    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
    first = (len(ids) - 1) % capacity + 1
    edges = [0, *range(first, len(ids) + 1, capacity)]
    return [(i, a, b - a, ids[a:b].tobytes()) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def fullest(counts: dict[int, int], seed: int, capacity: int, slack: int = 0) -> list[int]:
    """Lengths that, with ``seed``, fill a sequence best, longest first: a subset sum over bits.

    Bit s of ``reach`` says that lengths seen so far can add up to s. Each length enters
    as often as it is there and fits; going back over the steps gives one best choice.
    Shorter lengths are not looked at once at most ``slack`` tokens stay free.
    """
    room, reach, steps = capacity - seed, 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        for _ in range(min(counts[length] - (length == seed), room // length)):
            wider = (reach | reach << length) & mask
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach.bit_length() + slack > room:
            break
    left, chosen = reach.bit_length() - 1, [seed]
    for length, before in reversed(steps):
        if not before >> left & 1:
            chosen.append(length)
            left -= length
    return sorted(chosen, reverse=True)


def best_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """The plan with the fewest sequences over several slacks: some room left free can save short pieces for later."""
    plans = [plan(counts, capacity, slack) for slack in (0, *(1 << i for i in range(capacity.bit_length() - 3)))]
    return min(plans, key=lambda p: p.attrs["sequences"])


def plan(counts: dict[int, int], capacity: int, slack: int = 0) -> pd.DataFrame:
    """How pieces of each length are dealt out, by their rank among the pieces of that length.

    Minimum bin slack: the longest length left opens a sequence, the fullest combination
    completes it, and that combination is used as often as the pieces last. So the work
    depends on the number of different lengths, not on the number of pieces. A row says:
    ranks from ``rank`` on go ``each`` to a sequence, from ``sequence`` and ``offset`` on.
    """
    left, rows, sequence = {k: v for k, v in counts.items() if v}, [], 0
    used = dict.fromkeys(left, 0)
    while left:
        chosen = fullest(left, max(left), capacity, slack)
        each = {x: chosen.count(x) for x in chosen}
        times, offset = min(left[x] // n for x, n in each.items()), 0
        for length, n in each.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    steps = pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"]).sort_values(["length", "rank"])
    steps.attrs["sequences"] = sequence
    return steps


def token_pieces(docs: DataFrame, tokenizer_path: str, text_col: str = "text", end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """``docs`` with one row per piece of at most ``capacity`` tokens: ``piece, start, length, ids``.

    ``ids`` holds the token ids themselves, as little-endian unsigned 32-bit numbers. Each document ends with ``end_id``; a null text is empty and so gives one piece of one token.
    """
    bound_batches(docs.sparkSession)

    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids:binary>>")
    def pieces(texts: pd.Series) -> pd.Series:
        tokenizer = tokenizer_of(tokenizer_path)
        return pd.Series([cut(tokenizer.ids(t or ""), end_id, capacity) for t in texts], dtype=object)

    rows = packed(docs).withColumn("part", F.explode(pieces(field(text_col))))
    return unpacked(rows, {name: F.col("part")[name] for name in ("piece", "start", "length", "ids")})


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 1024) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies, in as few sequences as the method finds.

    Lengths run from 1 to ``capacity``. Only the count of each length comes to the
    driver. Every piece gets its rank among those of its length: pieces are dealt into
    small groups by hash, numbered there, and the sizes of the groups before are added.
    That is done without the other columns, which only move once, to meet their place.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = packed(pieces)
    rows = stored(rows.select("*", field(length_col).alias("length"), F.xxhash64(*map(field, pieces.columns)).alias("hash"),
                              F.monotonically_increasing_id().alias("row")), "pieces", compression="zstd")
    dealt = rows.select("row", "length", "hash", F.pmod("hash", F.lit(groups)).alias("part"))
    sizes = stored(dealt.groupBy("length", "part").count(), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = dealt.withColumn(
        "in_part", F.row_number().over(Window.partitionBy("length", "part").orderBy("hash", "row")) - 1
    ).join(starts, ["length", "part"])
    sent = spark.sparkContext.broadcast(best_plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        steps = sent.value
        step = 1 << 44
        found = steps.iloc[np.searchsorted((steps["length"] * step + steps["rank"]).to_numpy(), length * step + rank, "right") - 1]
        past = rank.to_numpy() - found["rank"].to_numpy()
        each = found["each"].to_numpy()
        return pd.DataFrame({"sequence_id": found["sequence"].to_numpy() + past // each,
                             "offset": found["offset"].to_numpy() + past % each * length.to_numpy()})

    placed = ranked.select("row", place("length", F.col("before") + F.col("in_part")).alias("place"))
    return unpacked(rows.join(placed, "row"), {"sequence_id": F.col("place.sequence_id"), "offset": F.col("place.offset")})
