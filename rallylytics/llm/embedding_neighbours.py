"""Link embeddings that point in nearly the same direction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import bound_batches, field, packed, stored, unpacked
from rallylytics.llm.components import connected_components

BLOCK = 1024


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, its length a power of two, in n log n steps."""
    rows, width, half = *x.shape, 1
    while half < width:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(rows, width)
        half *= 2
    return x / np.sqrt(width)


def _corners(x: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rotate at random; the nearest and second nearest corner of the cross-polytope, and the gap between them."""
    for _ in range(3):
        x = hadamard(x * rng.choice([-1.0, 1.0], x.shape[1]))
    size, rows = np.abs(x), np.arange(len(x))
    order = np.argpartition(-size, 1, axis=1)[:, :2]
    swap = size[rows, order[:, 0]] < size[rows, order[:, 1]]
    order[swap] = order[swap, ::-1]
    first, second = (2 * order[:, i] + (x[rows, order[:, i]] < 0) for i in (0, 1))
    return first, second, size[rows, order[:, 0]] - size[rows, order[:, 1]]


def buckets(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int = 0) -> np.ndarray:
    """For each row ``tables * (1 + probes)`` bucket numbers, the least certain corners swapped in the probes."""
    width = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
    rng, found, rows = np.random.default_rng(seed), [], np.arange(len(x))
    for table in range(tables):
        first, second, gap = (np.stack(part, 1) for part in zip(*(_corners(x, rng) for _ in range(hashes))))
        order = np.argsort(gap, 1)
        for probe in range(1 + min(probes, hashes)):
            corners = first.copy()
            if probe:
                corners[rows, order[:, probe - 1]] = second[rows, order[:, probe - 1]]
            number = np.full(len(x), table + 1, np.int64)
            for column in corners.T:
                number = number * (2 * width) + column
            found.append(number * 4096 + x.shape[1] % 4096)
    return np.stack(found, 1)


def links_in_group(bucket: int, x: np.ndarray, codes: np.ndarray, copies: np.ndarray, side: np.ndarray | None, least: float):
    """For each vector of a bucket: how many others it links with, and a smallest linked index to join.

    Pairs that already met in a bucket of a smaller number are left to that one, so
    each pair counts once. ``side`` limits the pairs to those between two blocks.
    """
    linked = x @ x.T >= least
    np.fill_diagonal(linked, False)
    if side is not None:
        linked &= side[:, None] != side[None]
    earlier, owner = np.where(codes < bucket, codes, -1), np.arange(len(x)).repeat(codes.shape[1])
    values, column = np.unique(earlier.ravel(), return_inverse=True)
    shared = np.bincount(column)[column] > 1
    shared &= earlier.ravel() >= 0
    if shared.any():
        _, column = np.unique(column[shared], return_inverse=True)
        met = np.zeros((len(x), column.max() + 1), np.float32)
        met[owner[shared], column] = 1
        linked &= met @ met.T == 0
    label, rows = np.arange(len(x)), np.flatnonzero(linked.any(1))
    while len(rows):
        new = np.minimum(label[rows], np.where(linked[rows], label, len(x)).min(1))
        if (new == label[rows]).all():
            break
        label[rows] = new
    return linked @ copies, label


def link_neighbours(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.95,
    tables: int = 8, hashes: int = 2, probes: int = 2,
) -> DataFrame:
    """``vectors`` with ``n_links``, ``component_id`` and ``kept`` (the id is its component's smallest).

    Two vectors link when their cosine, computed in double precision, is ``least`` or
    more. Candidates come from cross-polytope hashing: in each of ``tables`` tables a
    vector goes to the bucket of its nearest corners after fast random rotations, and
    to ``probes`` more where a corner was nearly another. All pairs within a bucket are
    compared, in blocks, and only counts leave the task. At a cosine of 0.95 more than
    99.9 in 100 pairs share a bucket with the defaults. Equal vectors are merged first.

    Vectors that are null, zero, or hold null or non-finite numbers link with nothing, as
    do vectors of different lengths. Rows without an id take no part. Repeated rows of
    one id count as one.
    """
    bound_batches(vectors.sparkSession)
    value = F.col("v")
    sound = value.isNotNull() & (F.size(value) > 0) & F.forall(
        value, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(value, lambda v: v != 0)
    plain = vectors.select(F.col(id_col).alias("id"), F.transform(vector_col, lambda v: v.cast("double") + 0.0).alias("v"))
    plain = plain.where(F.coalesce(sound, F.lit(False)) & F.col("id").isNotNull()).distinct()
    merged = stored(plain.groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    @F.pandas_udf("unit array<double>, codes array<long>")
    def describe(values: pd.Series) -> pd.DataFrame:
        units, codes = [None] * len(values), [None] * len(values)
        for size, at in values.map(len).groupby(values.map(len)).groups.items():
            rows = values.index.get_indexer(at)
            x = np.stack(values.iloc[rows])
            x = x / np.abs(x).max(1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            for row, unit, code in zip(rows, x, buckets(x, tables, hashes, probes)):
                units[row], codes[row] = unit, code
        return pd.DataFrame({"unit": units, "codes": codes})

    described = stored(merged.select("node", "copies", describe("v").alias("d")).select("node", "copies", "d.*"), "buckets")
    keyed = described.select("node", F.explode(F.array_distinct("codes")).alias("key"))
    full = keyed.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select(
        "key", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    members = (keyed.join(full, "key").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
               .select("key", "node", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
               .select("key", "node", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
               .join(described, "node"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from rallylytics.llm.ngram_jaccard_join import _groups

        for group in _groups(batches, ["key", "i", "j"]):
            across = group["i"].iloc[0] != group["j"].iloc[0]
            nodes = group["node"].to_numpy()
            count, label = links_in_group(
                group["key"].iloc[0], np.stack(group["unit"]), np.stack(group["codes"]), group["copies"].to_numpy(),
                group["own"].to_numpy() if across else None, least)
            if count.any():
                yield pd.DataFrame({"node": nodes, "n": count, "to": nodes[label]})[count > 0]

    found = stored(members.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "node").mapInPandas(
        compare, "node long, n long, to long"), "links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    label = connected_components(found.where("node != to").select("node", "to").distinct())
    result = (plain.join(merged, "v").join(counts, "node", "left").join(label, "node", "left").groupBy("id").agg(
        F.max(F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.min(F.coalesce("component", "node")).alias("component")))
    rows = packed(vectors).withColumn("id", field(id_col)).join(result, "id", "left")
    component = F.coalesce("component", "id")
    return unpacked(rows, {"n_links": F.coalesce("n", F.lit(0)), "component_id": component, "kept": component == F.col("id")})
