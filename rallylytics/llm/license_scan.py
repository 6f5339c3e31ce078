"""Find the licenses that a text names or quotes, by ordered signatures."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import field, packed, unpacked
from rallylytics.llm.license_rules import RULES, Rule

PARTING = "".join(map(chr, range(128))).translate({ord(c): None for c in string.ascii_letters + string.digits})


def bounded(rule: Rule) -> str:
    """The pattern of a rule, matching whole words only."""
    return f"(?<= )(?:{rule.pattern})(?= )"


def words_of(text: Column) -> Column:
    """The words of a text: ASCII letters in lower case, split at every other ASCII character but digits."""
    plain = F.translate(text, string.ascii_uppercase + PARTING, string.ascii_lowercase + " " * len(PARTING))
    return F.array_remove(F.split(plain, " "), "")


def _n_spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" ")))


def _places(text: Column, n_words: Column, rules: Column) -> Column:
    """Each rule that matches, with the number of its matches and where the first and the last start."""
    parts = F.transform(rules, lambda rule: F.struct(
        rule.alias("rule"), F.split(text, rule["pattern"], -1).alias("between"),
        F.try_element_at(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), F.lit(-1)).alias("last")))
    return F.transform(F.filter(parts, lambda p: F.size(p["between"]) > 1), lambda p: F.struct(
        p["rule"]["label"].alias("label"), p["rule"]["confidence"].alias("confidence"), p["rule"]["pattern"].alias("pattern"),
        (F.size(p["between"]) - 1).cast("long").alias("places"),
        (_n_spaces(p["between"][0]) - 1).cast("long").alias("first_word"),
        (n_words - _n_spaces(F.element_at(p["between"], -1)) - _n_spaces(p["last"])).cast("long").alias("last_word")))


def _not_overlapped(text: Column, found: Column) -> Column:
    """Which of the rules found have a match that shares no word with one of an earlier rule."""
    nothing = F.struct(text.alias("free"), F.array().cast("array<boolean>").alias("own"))

    def take(done: Column, rule: Column) -> Column:
        left = F.regexp_replace(done["free"], rule["pattern"], F.lit("\n"))  # no pattern matches a line end
        return F.struct(left.alias("free"), F.concat(done["own"], F.array(left != done["free"])).alias("own"))

    return F.aggregate(found, nothing, take, lambda done: done["own"])


def scan_licenses(docs: DataFrame, text_col: str = "text", rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with ``n_words`` and ``signatures``, one entry for each rule that matches the text.

    An entry has ``label``, ``confidence`` (0 to 1), ``pattern``, ``places`` (how many matches),
    ``first_word`` and ``last_word`` (where the first and the last match start, in words from 0)
    and ``counts``. Rules are ordered: where matches overlap or one contains the other, that of
    the earlier rule wins, and ``counts`` is false when a rule has no match left. A rule is tried only
    on texts that hold its keyword. Everything happens within the row: no shuffle, no join.

    Null and empty texts have no words and no signatures. Rows stand for themselves, so null
    or repeated ids do not matter.
    """
    keywords = F.array(*[F.lit(word) for word in sorted({rule.keyword for rule in rules})])
    signatures = F.array(*[F.struct(
        F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"), F.lit(r.confidence).alias("confidence"),
        F.lit(bounded(r)).alias("pattern")) for r in rules])
    rows = packed(docs).withColumn("words", words_of(F.coalesce(field(text_col), F.lit(""))))
    rows = rows.withColumn("clues", F.array_intersect("words", keywords)).withColumn("n_words", F.size("words").cast("long"))
    rows = rows.withColumn("plain", F.when(F.size("clues") > 0, F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))))
    tried = F.filter(signatures, lambda rule: F.array_contains("clues", rule["keyword"]))
    rows = rows.withColumn("found", F.when(F.col("plain").isNotNull(), _places(F.col("plain"), F.col("n_words"), tried)))
    rows = rows.withColumn("own", F.when(F.size("found") > 0, _not_overlapped(F.col("plain"), F.col("found"))))
    shown = F.zip_with("found", "own", lambda f, own: f.withField("counts", own))
    return unpacked(rows, {
        "n_words": F.col("n_words"),
        "signatures": F.when(F.col("own").isNotNull(), shown).otherwise(F.array().cast(
            "array<struct<label:string,confidence:double,pattern:string,places:bigint,first_word:bigint,last_word:bigint,counts:boolean>>"))})
