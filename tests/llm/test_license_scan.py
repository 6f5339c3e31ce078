"""License signatures: their places, their order, and odd texts. All texts are made up for the test."""

from __future__ import annotations

import random
import re

from rallylytics.llm.license_rules import FAMILIES, RULES, Rule
from rallylytics.llm.license_scan import bounded, scan_licenses


def scanned(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r.id: r for r in scan_licenses(docs, **options).collect()}


def labels(row):
    return [s.label for s in row.signatures if s.counts]


def test_places_of_phrases_equal_a_plain_count(spark):
    rng = random.Random(4)
    pieces = ["gnu", "general", "public", "license", "GNU General Public License", "mit", "MIT-License", "cc", "by", "CC BY", "apache", "é", "\n", "license2", "v3"]
    texts = [" ".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(300)]
    for i, row in scanned(spark, texts).items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[i].lower())
        found = {s.pattern: (s.places, s.first_word, s.last_word) for s in row.signatures}
        assert row.n_words == len(words)
        for rule in FAMILIES:
            phrase = rule.pattern.split()
            at = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
            assert found.get(bounded(rule)) == ((len(at), at[0], at[-1]) if at else None)


def test_earlier_rules_win_where_matches_overlap(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0 (the License)", "This is under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: BSD-3-Clause", "CC BY-NC 4.0", "GPLv3", "the MIT License; see also the Apache License",
        "licensed to the apache tribe", "GNU GPL version 2 or CC0 1.0"]
    found = {i: labels(row) for i, row in scanned(spark, texts).items()}
    assert found == {0: ["apache-2.0"], 1: ["gpl-3.0"], 2: ["bsd-3-clause"], 3: ["cc-by-nc"], 4: ["gpl-3.0"], 5: ["apache", "mit"], 6: [], 7: ["cc0-1.0", "gpl-2.0"]}
    rules = [Rule("long", "b", "a b c", 1.0), Rule("short", "b", "b", 0.5)]
    row = scanned(spark, ["a b c", "a b c b"], rules=rules)
    assert labels(row[0]) == ["long"] and labels(row[1]) == ["long", "short"] and row[1].signatures[1].places == 2


def test_each_keyword_stands_in_every_match():
    """A text without a rule's keyword is not searched, so the keyword may not be an optional part of the pattern."""
    for rule in RULES:
        needed = re.sub(r" ?\([^()]*\)\?|\w\?", "", re.sub(r" ?\([^()]*\)\?", "", rule.pattern))
        choices = [re.sub(r"\(([^()]*)\)", lambda m: m[1].split("|")[i % len(m[1].split("|"))], needed) for i in range(6)]
        assert all(re.search(rf"(^| ){re.escape(rule.keyword)}( |$)", c) for c in choices), rule


def test_odd_texts(spark):
    docs = spark.createDataFrame([(None, None, 1), (1, "", 1), (1, "MIT License", 1), (1, "MIT License", 1), (2, "mit license " * 50_000, 1)], "id long, text string, n_words int")
    rows = scan_licenses(docs).collect()
    assert sorted(r.n_words for r in rows) == [0, 0, 2, 2, 100_000] and set(rows[0].asDict()) == {"id", "text", "n_words", "signatures"}
    assert [s.places for r in rows if r.id == 2 for s in r.signatures] == [50_000]
    assert scan_licenses(docs.limit(0)).count() == 0
