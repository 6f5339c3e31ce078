"""Link documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, field, packed, stored, unpacked
from rallylytics.llm.components import connected_components

#: Expected number of equal words in the sketches of a linked pair; one is missed with a chance of about exp(-14).
SURE = 14.0
#: So many words at least keep all that two small sets share from falling on the words in which they differ.
LEAST_WORDS = 32
BLOCK = 2048


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run, one without words none.

    Words are parted by ASCII white space; ASCII letters compare in lower case.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, len(parts))
    size = min(words, len(parts))
    run = np.full(len(parts) - size + 1, size, np.uint64)
    for i in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(run)]
    return np.unique(mix(run))


@cache
def bands(percent: int) -> list[tuple[int, int, int]]:
    """``least, most, words``: size bands, and how many words a sketch has in each.

    Sets of sizes a and b that link differ in (a + b)(1 - t) / (1 + t) shingles at most.
    With more words than that, one word must be equal (pigeonhole), but it may be empty in
    both; LEAST_WORDS make that rare for small sets. For large sets far fewer words than
    differences do: the differing shingles fall on words at random and leave SURE of them equal.
    """
    found, least, t = [], 1, percent / 100
    while least < 1 << 40:
        most = max(least, least * 3 // 2 - 1)
        differ = math.floor((most + most / t) * (1 - t) / (1 + t) + 1e-9)
        words, full = 1, differ + 3
        while words < full and words * math.exp(-differ / words) * (1 - math.exp(-least / words)) < SURE:
            words += 1 + words // 50
        found.append((least, most, max(LEAST_WORDS, min(words, full)) if differ else 0))
        least = most + 1
    return found


def sketch_words(tokens: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of a set: for its band and those below with possible partners, each word of its sketch.

    A word is the XOR of the hashes of the tokens that fall on it, so equal words mean,
    but for chance, equal tokens there, and the number of unequal words is never more
    than the number of tokens in which two sets differ. Empty words are no keys.
    """
    keys = [np.zeros(0, np.uint64)]
    for i, (least, most, words) in enumerate(bands(percent)):
        if least > len(tokens):
            break
        if not words or 100 * most < percent * len(tokens):
            continue
        place = (tokens >> np.uint64(20)) % np.uint64(words)
        order = np.argsort(place, kind="stable")
        place = place[order]
        first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        folded = np.bitwise_xor.reduceat(mix(tokens[order] ^ np.uint64(0xA5A5A5A5)), first)
        keys.append(mix(folded + np.uint64(i << 40) + place[first]))
    return np.concatenate(keys).view(np.int64)


def parity_bits(tokens: np.ndarray) -> bytes:
    """A sketch of at least four bits a token; each token flips one bit, so distance never exceeds the difference."""
    size = max(256, 1 << (4 * len(tokens) - 1).bit_length())
    return np.packbits(np.bincount((tokens & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def fold(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of 64-bit numbers, longer ones folded by XOR to the shortest."""
    width = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, np.uint64).reshape(-1, width // 8), 0) for s in sketches])


def _distance(i: int, sizes: np.ndarray, bits: np.ndarray, percent: int) -> np.ndarray:
    """Lower bounds of the difference between set i and all others; infinite where they cannot link."""
    far = np.maximum(np.bitwise_count(bits ^ bits[i]).sum(1, dtype=np.int64), np.abs(sizes - sizes[i]))
    return np.where(far * (100 + percent) <= (sizes + sizes[i]) * (100 - percent), far, np.inf)


def nearest_tree(sizes: np.ndarray, bits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """The pairs of a minimum spanning forest over all pairs that may link (Prim's method)."""
    near, best, left, at, pairs = np.zeros(len(sizes), int), np.full(len(sizes), np.inf), np.ones(len(sizes), bool), 0, []
    left[0] = False
    for _ in range(len(sizes) - 1):
        far = _distance(at, sizes, bits, percent)
        closer = left & (far < best)
        best[closer], near[closer] = far[closer], at
        at = int(np.argmin(np.where(left, best, np.inf))) if np.isfinite(best[left]).any() else int(np.argmax(left))
        if np.isfinite(best[at]):
            pairs.append((near[at], at))
        left[at] = False
    return pairs


def other_pairs(sizes: np.ndarray, bits: np.ndarray, percent: int, labels: np.ndarray) -> list[tuple[int, int]]:
    """All pairs that may link and lie in different components."""
    return [(i, int(j)) for i in range(len(sizes) - 1)
            for j in i + 1 + np.flatnonzero(np.isfinite(_distance(i, sizes, bits, percent)[i + 1:]) & (labels[i + 1:] != labels[i]))]


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each key in turn, of batches sorted by it; holds one batch and one group at a time."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = batch[keys].to_numpy()
        edges = [0, *(1 + np.flatnonzero((values[1:] != values[:-1]).any(1))), len(batch)]
        for a, b in zip(edges[:-2], edges[1:-1]):
            yield batch.iloc[a:b]
        rest = batch.iloc[edges[-2]:]
    if rest is not None and len(rest):
        yield rest


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """``key, a, b``: pairs to verify, from the sketches of the sets that share a word.

    Without a column ``label``, each group gives a spanning forest: fewer pairs than members.
    """
    again = "label" in members.columns

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, ["key", "i", "j"]):
            nodes, sizes, bits = group["node"].to_numpy(), group["n"].to_numpy(), fold(list(group["bits"]))
            pairs = (other_pairs(sizes, bits, percent, group["label"].to_numpy()) if again else nearest_tree(sizes, bits, percent))
            if pairs:
                a, b = nodes[np.array(pairs)].T
                yield pd.DataFrame({"key": group["key"].iloc[0], "a": np.minimum(a, b), "b": np.maximum(a, b)})

    return members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "node").mapInPandas(
        compare, "key long, a long, b long")


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "node"), F.col("blocks"))


def dealt_twice(shared: DataFrame) -> DataFrame:
    """The members of each group in blocks ``i``; those of a large group once more in other blocks (``j`` = 1).

    Near copies are joined within each block, and the second dealing joins the blocks, so a
    group of any size costs two rows a member.
    """
    dealings = [F.struct(_block(seed).alias("i"), F.lit(seed).cast("long").alias("j")) for seed in (0, 1)]
    return shared.select("key", "node", F.inline(F.when(F.col("blocks") > 1, F.array(*dealings)).otherwise(F.array(dealings[0]))))


def block_pairs(shared: DataFrame) -> DataFrame:
    """The members of each group once for every pair of blocks ``i``, ``j`` that theirs is part of."""
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    rows = shared.withColumn("own", _block(0)).select("key", "node", "label", "own", every)
    return rows.select("key", "node", "label", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))


def _verified(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets really reach the similarity."""
    return (pairs.join(tokens.toDF("a", "ta"), "a").join(tokens.toDF("b", "tb"), "b")
            .withColumn("same", F.size(F.array_intersect("ta", "tb")))
            .where(100 * F.col("same") >= percent * (F.size("ta") + F.size("tb") - F.col("same"))).select("a", "b").distinct())


def link_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents link when the sets of their runs of ``words`` words have a Jaccard
    similarity of ``percent`` / 100 or more. Ids are whole numbers.

    Equal sets are merged first. Each remaining set gets a parity sketch; sets of similar
    size that share a word of it are compared by finer sketches, whose Hamming distance
    never exceeds the true difference. Of each such group only a spanning forest of the
    closest pairs is verified on the full sets, in large groups of each block of members, in
    two ways of dealing them to blocks. Where a group is not one component after that, and a pair
    failed or there are several blocks, the remaining pairs between different components are
    verified too, so no link is lost; thousands of near copies never give all their pairs.

    Texts without words have an empty set and link with nothing. Rows that share an id
    count as one document with several texts. Rows without an id get no component.
    """
    spark = docs.sparkSession
    bound_batches(spark)

    @F.pandas_udf("n long, same binary, keys array<long>, bits binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for tokens in (shingles(t, words) for t in texts):
            rows.append((len(tokens), xxhash.xxh3_128_digest(tokens.tobytes()), sketch_words(tokens, percent), parity_bits(tokens)) if len(tokens) else (0, None, None, None))
        return pd.DataFrame(rows, columns=["n", "same", "keys", "bits"])

    @F.pandas_udf("array<long>")
    def tokens_of(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(t, words).view(np.int64) for t in texts], dtype=object)

    plain = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    described = stored(plain.select("id", describe("text").alias("d")).select("id", "d.*"), "sketches")
    sets = stored(described.where("n > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.first("n").alias("n"), F.first("keys").alias("keys"), F.first("bits").alias("bits")), "sets")

    keyed = sets.select("node", F.explode("keys").alias("key"))
    groups = (keyed.groupBy("key").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")).where("size > 1")
              .groupBy("size", "who").agg(F.min("key").alias("key")).select("key", F.ceil(F.col("size") / BLOCK).alias("blocks")))
    shared = stored(keyed.join(groups, "key"), "shared-words")
    sketches = sets.select("node", "n", "bits")

    tried = stored(_candidates(dealt_twice(shared).join(sketches, "node"), percent), "pairs")
    involved = tried.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # The number of involved documents grows with the corpus, so their ids are never broadcast.
    tokens = stored(plain.join(involved.hint("merge"), "id").select("id", tokens_of("text").alias("t")), "tokens")
    links = stored(_verified(tried.select("a", "b").distinct(), tokens, percent), "links")
    failed = tried.join(links, ["a", "b"], "left_anti").select("key").distinct().withColumn("failed", F.lit(True))
    label = connected_components(links).toDF("node", "label")
    labelled = shared.join(label, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = labelled.groupBy("key").agg(F.max("blocks").alias("most"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_keys = apart.join(failed, "key", "left").where("failed or most > 1").select("key")
    open_groups = block_pairs(labelled.join(open_keys, "key")).join(sketches, "node")
    more = stored(_candidates(open_groups, percent).select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
    extra = _verified(more, tokens, percent)  # a set that may link with any other is in a tree, so its tokens are there
    label = connected_components(links.union(extra))

    named = (described.where("n > 0").select("id", "same").distinct().join(sets.select("same", "node"), "same")
             .join(label, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("component")))
    rows = packed(docs).withColumn("id", field(id_col).cast("long"))
    sizes = described.groupBy("id").agg(F.max("n").alias("n"))
    return unpacked(rows.join(sizes, "id", "left").join(named, "id", "left"), {
        "n_shingles": F.col("n"), "component_id": F.coalesce("component", "id")})
