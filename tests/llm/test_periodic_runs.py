"""Runs of repeated phrases against a search that compares every word with every later one. All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from rallylytics.llm.periodic_runs import collapse_repeats, periodic_runs


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng):
    letters = rng.choice([1, 2, 3, 50])
    words = [rng.randrange(letters) for _ in range(rng.randrange(300))]
    for _ in range(rng.randrange(4)):
        phrase = [rng.randrange(letters) for _ in range(rng.randrange(1, 40))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (phrase * rng.randrange(2, 8))[: -1 - rng.randrange(len(phrase))]
    return words * rng.choice([1] * 19 + [4])


def test_runs_equal_the_plain_search():
    rng, total = random.Random(1), 0
    for _ in range(1500):
        words = repetitive(rng)
        found = periodic_runs(np.array(words, np.int64))
        assert found == plain_runs(words)
        total += len(found)
    assert total > 500


def test_long_texts_take_linear_time():
    assert periodic_runs(np.arange(400_000) % 90_000) == [(0, 400_000, 90_000)]
    assert periodic_runs(np.zeros(400_000, np.int64)) == [(0, 400_000, 1)]


def test_only_the_first_repeat_stays(spark):
    phrase = "one two\tthree\n"
    texts = [None, "", " \n", "a b", "x " * 6, f"so {phrase * 4}end", f"so {phrase * 3}end", "é 🙂 " * 5 + "é", "x x x x x"]
    docs = spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts)] + [(None, "x " * 6, 1, "r")] * 2, "id long, text string, n_words int, `runs` string")
    found = collapse_repeats(docs).collect()
    rows = {r.id: (r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found}
    assert len(found) == len(texts) + 2 and set(found[0].asDict()) == {"id", "text", "n_words", "runs", "collapsed"}
    assert rows == {
        0: (0, [], ""), 1: (0, [], ""), 2: (0, [], ""), 3: (2, [], "a b"), 4: (6, [(0, 6, 1)], "x"), None: (6, [(0, 6, 1)], "x"),
        5: (14, [(1, 12, 3)], "so one two three end"), 6: (11, [], "so" + " one two three" * 3 + " end"),
        7: (11, [(0, 11, 2)], "é 🙂"), 8: (5, [], "x x x x x")}
    assert collapse_repeats(docs.limit(0)).count() == 0
