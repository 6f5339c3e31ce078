"""Repairs of conversations against a search over all edits by cost and name. All turns are made up for the test."""

from __future__ import annotations

import heapq
import random

import numpy as np

from rallylytics.llm.conversation_repair import cheapest_repairs, repair_conversations


def plain_repair(codes):
    """The first complete repair when partial ones are taken by cost, then alphabetically."""
    heap, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, last = heapq.heappop(heap)
        if row == len(codes) and last in ("", "a"):
            return cost, audit
        if (row, last) in done:
            continue
        done.add((row, last))
        following = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 2, audit + "I", row, following))
        if row < len(codes):
            role, fault = "suao"[codes[row] % 4], codes[row] // 4
            heapq.heappush(heap, (cost + 3, audit + "D", row + 1, last))
            if fault in (0, 3):
                more = cost + (fault == 3)
                heapq.heappush(heap, (more + 2, audit + "R", row + 1, following))
                if role == following or (role, last) == ("s", ""):
                    heapq.heappush(heap, (more, audit + "K", row + 1, role))


def test_repairs_are_the_cheapest_and_first(spark):
    rng = random.Random(3)
    made = [np.array([rng.choice([0, 1, 1, 2, 2, 3]) + 4 * rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(rng.choice([0, 1, 2, 3, 5, 8, 63, 64, 130]))], int)
            for _ in range(1500)]
    assert list(cheapest_repairs(made)) == [plain_repair(codes) for codes in made]


def repaired(spark, rows):
    found, turns = repair_conversations(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string, cost int"))
    texts = {}
    for r in turns.orderBy("conv_id", "place").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: tuple(r)[1:] for r in found.collect()}, texts


def test_faults_and_edits_of_small_conversations(spark):
    rows = [
        ("fine", 0, "system", "S."), ("fine", 1, "user", "Hi."), ("fine", 2, "assistant", "Yes!"),
        ("gap", 0, "user", "Hi."), ("gap", 3, "assistant", "cut of"),
        ("twice", 0, "user", "Hi."), ("twice", 1, "user", "Hi."), ("twice", 2, "assistant", "Yes."),
        ("role", 0, "user", "Hi."), ("role", 1, "user", "Yes."),
        ("empty", 0, "user", "\t"), ("odd", None, None, "Who?"), ("odd", None, "assistant", None), (None, 1, "user", "Hi.")]
    found, texts = repaired(spark, [(*row, 1) for row in rows])
    assert found == {
        "fine": (0, 0, 0, 0, 0, 0, "KKK"), "gap": (2, 0, 0, 1, 0, 1, "KK"), "twice": (0, 0, 1, 0, 1, 3, "KDK"),
        "role": (0, 0, 0, 0, 1, 2, "KR"), "empty": (0, 1, 0, 0, 0, 3, "D"), "odd": (0, 1, 0, 0, 1, 6, "DD")}
    assert texts["role"] == [("user", "Hi."), ("assistant", "Yes.")] and texts["gap"][1] == ("assistant", "cut of") and "empty" not in texts
    assert repaired(spark, []) == ({}, {})


def test_a_long_conversation_is_mended_in_order(spark):
    rows = [("long", i, ("user", "assistant")[i % 2], f"Turn {i}.", 1) for i in range(9_000) if i != 5_001]
    found, texts = repaired(spark, rows)
    assert found == {"long": (1, 0, 0, 0, 1, 2, "K" * 5_001 + "I" + "K" * 3_998)}
    assert texts["long"][5_000:5_003] == [("user", "Turn 5000."), ("assistant", ""), ("user", "Turn 5002.")] and len(texts["long"]) == 9_000
