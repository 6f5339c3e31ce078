"""Mend conversations with the cheapest edits, so that users and assistants take turns again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rallylytics.llm.common import stored
from rallylytics.llm.line_dedup import BLANKS

#: Edits in the order in which equally cheap repairs are preferred, and what each costs.
DELETE, INSERT, KEEP, REROLE = range(4)
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
#: A turn as one hex digit: its role (system, user, assistant, other) + 4 * its fault (none, blank, duplicate, truncated).
END = 16
#: What has been said last: nothing yet, the system, a user, an assistant. The next role is assistant after a user, else user.
GO = np.array([2, 2, 3, 2])
#: State after keeping a turn of each role, -1 where that role can't come next. The end is reached from 0 or 3.
KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1], [0, -1, -1, 0]])
FOLLOWS = np.array([[0, 1, 0, 0, 1], [0, 0, 1, 0, 1], [0, 1, 0, 0, 1], [0, 0, 0, 0, 1], [1, 1, 1, 1, 1]], bool)
FAR = 1 << 40
BLOCK_TURNS, BLOCKS_AT_ONCE = 64, 1024
PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, turns array<struct<row:long,role:string>>"


def arc_costs(code: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs before one turn: ``edits`` for each edit (edit, block, state, end), the least of them, and the states that keeping leads to."""
    role, fault = np.where(code == END, 4, code % 4), np.where(code == END, 0, code // 4)
    extra = np.where(fault == 3, TRUNCATED_COST, 0)[:, None, None]
    barred = ((fault == 1) | (fault == 2))[:, None, None]
    kept = KEPT[role]
    keep = np.where(barred | (kept < 0)[:, :, None], FAR, np.take_along_axis(after, np.maximum(kept, 0)[:, :, None], 1) + extra)
    ended = (code == END)[:, None, None]
    delete = np.where(ended, FAR, after + DELETE_COST)
    rerole = np.where(ended | barred, FAR, after[:, GO] + REROLE_COST + extra)
    least = np.minimum(np.minimum(delete, keep), rerole)
    user, assistant = least[:, 2], least[:, 3]
    least[:, 2], least[:, 3] = np.minimum(user, assistant + INSERT_COST), np.minimum(assistant, user + INSERT_COST)
    least[:, :2] = np.minimum(least[:, :2], least[:, 2:3] + INSERT_COST)
    return np.stack([delete, least[:, GO] + INSERT_COST, keep, rerole]), np.minimum(least, FAR), kept


def crossing_costs(blocks: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The least cost of passing each block from any state to any state; blocks stand at the right of the array."""
    after = np.tile(np.where(np.eye(4, dtype=bool), 0, FAR), (len(blocks), 1, 1))
    for i in range(blocks.shape[1] - 1, -1, -1):
        after = np.where((i >= firsts)[:, None, None], arc_costs(blocks[:, i], after)[1], after)
    return after


def least_audits(blocks: np.ndarray, firsts: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, list[str], np.ndarray]:
    """For each block and state before it: the number of its audit, the audits, and the state behind the block.

    ``after`` has the costs from the end of each block to the end of its conversation. Every
    node, a turn and a state, keeps its cheapest edit, of equal ones the first. Then audits
    of 1, 2, 4, ... edits are ranked, each pair of ranks by one pointer, while the pointers
    double their reach; in the end a node's rank stands for all edits up to the block's end.
    """
    n, width = blocks.shape
    letter, target = np.full((width + 1, n, 4), -1), np.arange((width + 1) * n * 4).reshape(width + 1, n, 4)
    after, here = after[:, :, None], np.arange(n)[:, None] * 4
    for i in range(width - 1, -1, -1):
        edits, after_, kept = arc_costs(blocks[:, i], after)
        best = edits[..., 0].argmin(0)
        states = np.choose(best, [np.arange(4)[None], GO[None], np.maximum(kept, 0), GO[None]])
        letter[i], target[i] = np.where((blocks[:, i] == END)[:, None] & (best == KEEP), -1, best), (i + (best != INSERT)) * n * 4 + here + states
        after = after_
    rank, reach, audits = letter.ravel() + 1, target.ravel(), ["", *LETTERS]
    while (reach[reach] != reach).any():
        pairs, rank = np.unique(rank * len(audits) + rank[reach], return_inverse=True)
        audits = [audits[p // len(audits)] + audits[p % len(audits)] for p in pairs.tolist()]
        reach = reach[reach]
    starts = firsts[:, None] * n * 4 + here + np.arange(4)
    return rank[starts], audits, reach[starts] % 4


def cheapest_repairs(conversations: list[np.ndarray]) -> Iterator[tuple[int, str]]:
    """``cost, audit`` of each conversation, given as the codes of its turns.

    Conversations are cut into blocks that are solved side by side: first what each block
    costs from state to state, then, from the last block back, what the rest costs from each
    state on, then the edits within the blocks.
    """
    cut = [np.append(codes, END)[i : i + BLOCK_TURNS] for codes in conversations for i in range(0, len(codes) + 1, BLOCK_TURNS)]
    last = np.cumsum([len(codes) // BLOCK_TURNS + 1 for codes in conversations]) - 1
    ends, is_last = np.zeros((len(cut), 4), np.int64), np.zeros(len(cut), bool)
    is_last[last] = True
    order = sorted(range(len(cut)), key=lambda b: len(cut[b]))
    groups = []
    for at in range(0, len(order), BLOCKS_AT_ONCE):
        group = order[at : at + BLOCKS_AT_ONCE]
        width = len(cut[group[-1]])
        firsts = np.array([width - len(cut[b]) for b in group])
        groups.append((group, np.stack([np.pad(cut[b], (width - len(cut[b]), 0)) for b in group]), firsts))
    crossing = np.empty((len(cut), 4, 4), np.int64)
    for group, blocks, firsts in groups:
        crossing[group] = crossing_costs(blocks, firsts)
    for b in range(len(cut) - 2, -1, -1):
        if not is_last[b]:
            ends[b] = (crossing[b + 1] + ends[b + 1]).min(1)
    audit, behind = [()] * len(cut), np.empty((len(cut), 4), np.int64)
    for group, blocks, firsts in groups:
        ranks, audits, behind[group] = least_audits(blocks, firsts, ends[group])
        for b, own in zip(group, ranks.tolist()):
            audit[b] = tuple(audits[r] for r in own)
    said, state, cost = [], 0, None
    for b in range(len(cut)):
        cost = (crossing[b, 0] + ends[b]).min() if cost is None else cost
        said.append(audit[b][state])
        state = int(behind[b, state])
        if is_last[b]:
            yield int(cost), "".join(said)
            said, state, cost = [], 0, None


def repaired_turns(codes: np.ndarray, audit: str) -> list[tuple[int | None, str | None]]:
    """The turns that an audit leaves: the number of the turn (none: inserted) and its new role (none: as it was)."""
    turns, row, state = [], 0, 0
    for letter in audit:
        if letter != "D":
            state = int(KEPT[codes[row] % 4, state] if letter == "K" else GO[state])
            turns.append((None if letter == "I" else row, None if letter == "K" else ("user", "assistant")[state - 2]))
        row += letter != "I"
    return turns


def plan_of(digits: pd.Series) -> pd.DataFrame:
    """The columns PLAN of conversations given as one hex digit a turn."""
    codes = [np.array([int(d, 16) for d in text], np.int64) for text in digits]
    rows = []
    for own, (cost, audit) in zip(codes, cheapest_repairs(codes)):
        faults = np.bincount(own // 4, minlength=4)[1:].tolist()
        rows.append((*faults, int((~FOLLOWS[own[:-1] % 4, own[1:] % 4]).sum()), cost, audit, repaired_turns(own, audit)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv, turn, role, text`` with ``row``, the place in the conversation, and ``digit``, the turn's role and fault.

    Rows are sorted into ranges over all conversations, so a very long one is spread over
    many tasks; the sizes of its ranges before say where each row stands.
    """
    keys = ["conv", "turn", "role", F.substring("text", 1, 64), "spread"]
    dealt = stored(turns.withColumn("spread", F.rand(7)).repartitionByRange(*keys).withColumn("range", F.spark_partition_id()), "turns")
    before = Window.partitionBy("conv").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("conv", "range").agg(F.count("*").alias("n")).select("conv", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv", "range").orderBy("turn", "role", "text", "spread")
    said = F.btrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    rows = dealt.withColumn("at", F.row_number().over(within) - 1).join(starts, ["conv", "range"]).select(
        "conv", "turn", "role", "text", (F.col("at") + F.col("before")).alias("row"), (said == "").alias("blank"),
        (~F.right(said, F.lit(1)).isin(".", "!", "?")).alias("truncated"),
        F.xxhash64("role", "text").alias("k1"), F.xxhash64(F.lit(7), "text", F.coalesce("role", F.lit("\0"))).alias("k2"))
    rows = stored(rows, "numbered-turns")
    same = ["conv", "k1", "k2"]
    first = rows.where("not blank").groupBy(*same).agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    fault = F.when(F.col("blank"), 1).when(F.col("row") > F.col("first"), 2).when(F.col("truncated"), 3).otherwise(0)
    role = F.coalesce(F.expr("nullif(position(left(role, 1) in 'sua'), 0) - 1"), F.lit(3))
    role = F.when(F.length("role") > 0, role).otherwise(3)
    return rows.join(first, same, "left").select("conv", "turn", "role", "text", "row", F.lower(F.hex(role + 4 * fault)).alias("digit"))


def in_order(rows: DataFrame, place: str, value: str) -> Column:
    """For an aggregation: the strings of a group joined in the order of their places."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(place, value))), lambda r: r[value]), "")


def repair_conversations(
    turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and the cheapest repair, and the repaired turns.

    The first table has a row for each conversation: its id, ``gaps`` (turn numbers left
    out), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns (each turn counts for
    its first fault), ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the edits in order. A repaired conversation is empty, or an optional system turn and
    then user and assistant in turns, told by the first letters of the roles. Edits: keep (K, 0), give another role (R, 2),
    delete (D, 3; blank and duplicate turns must go), insert an empty turn (I, 2); a
    truncated turn that stays costs 1 more. Of equally cheap repairs the first in the
    alphabet is taken. The second table has the id, ``place``, ``role`` and ``text`` of every turn after repair.

    Turns are ordered by number, then role and text; those without a number come first. A
    null text is blank, a null role fits nowhere. Turns without a conversation are left out,
    exactly repeated rows are duplicates. A conversation of any length is spread over
    tasks; what meets in one row is a digit for each turn, as the audit itself has.
    """
    said = turns.select(F.col(conversation_col).alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"),
                        F.col(text_col).alias("text")).where("conv is not null")
    rows = stored(numbered_turns(said), "turns-with-faults")
    digits = (rows.groupBy("conv", F.expr("row div 4096").alias("block")).agg(in_order(rows, "row", "digit").alias("digits"))
              .groupBy("conv").agg(in_order(rows, "block", "digits").alias("digits")))
    gaps = rows.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    plan = stored(digits.withColumn("plan", F.pandas_udf(plan_of, PLAN)("digits")).select("conv", "plan.*").join(gaps, "conv"), "repairs")
    edits = plan.select("conv", F.posexplode("turns").alias("place", "edit")).select(
        "conv", F.col("place").cast("long").alias("place"), F.col("edit.row").alias("row"), F.col("edit.role").alias("new_role"))
    repaired = edits.join(rows, ["conv", "row"], "left").select(
        F.col("conv").alias(conversation_col), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    found = plan.select(F.col("conv").alias(conversation_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    return found, repaired
