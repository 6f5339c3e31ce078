"""Scouting record codes as Spark column expressions.

A play-log record starts with a code. Its first character is the side
(``*`` home, ``a`` visiting). Touch codes are fixed width; ``~`` marks an absent
character. Characters: 1 side, 2-3 jersey, 4 skill, 5 type, 6 grade,
7-8 attack combination (attacks) or setter call (sets), 9 set target,
10 start zone, 11 end zone, 12 sub-zone, 13 subtype, 14 block count,
15 unused, 16 onward a custom code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skill letter (character 4 of a touch code) and the word used for it.
SKILL_WORDS = {
    "S": "Serve",
    "R": "Reception",
    "E": "Set",
    "A": "Attack",
    "B": "Block",
    "D": "Dig",
    "F": "Freeball",
}

# Record kinds and the code patterns that identify them, tested in this order.
RECORD_PATTERNS = (
    ("set_end", r"^\*\*\dset"),
    ("lineup", r">LUp$"),
    ("touch", r"^[*a]\d\d[SREABDF]"),
    ("point", r"^[*a]p\d+:\d+"),
    ("setter", r"^[*a]P\d+"),
    ("rotation", r"^[*a]z\d"),
    ("substitution", r"^[*a]c\d+:\d+"),
)

POINT_SCORE_PATTERN = r"^[*a]p(\d+):(\d+)"
SUBSTITUTION_PATTERN = r"^[*a]c(\d+):(\d+)"


def record_kind(code: Column) -> Column:
    """Kind of a play-log record from its code; ``other`` when no pattern matches."""
    expr = None
    for kind, pattern in RECORD_PATTERNS:
        expr = F.when(code.rlike(pattern), kind) if expr is None else expr.when(code.rlike(pattern), kind)
    return expr.otherwise("other")


def side_of(code: Column) -> Column:
    """``home`` for a leading ``*``, ``visiting`` for a leading ``a``, else null."""
    first = F.substring(code, 1, 1)
    return F.when(first == "*", "home").when(first == "a", "visiting")


def code_chars(code: Column, start: int, length: int = 1) -> Column:
    """Characters ``start``.. of a code; null when missing or made only of ``~``."""
    part = F.substring(code, start, length)
    return F.when((part != "") & ~part.rlike("^~+$"), part)


def code_int(code: Column, start: int, length: int = 1) -> Column:
    return code_chars(code, start, length).try_cast("int")


def skill_word(letter: Column) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in SKILL_WORDS.items() for x in pair])
    return F.try_element_at(mapping, letter)


def touch_columns(code: Column) -> dict[str, Column]:
    """The typed columns of a touch code (apply only to records of kind ``touch``)."""
    skill = skill_word(F.substring(code, 4, 1))
    pair = code_chars(code, 7, 2)
    custom = F.substring(code, 16, 1 << 20)
    return {
        "side": side_of(code),
        "player_number": code_int(code, 2, 2),
        "skill": skill,
        "skill_type": code_chars(code, 5),
        "evaluation_code": code_chars(code, 6),
        "attack_code": F.when(skill == "Attack", pair),
        "set_code": F.when(skill == "Set", pair),
        "set_type": code_chars(code, 9),
        "start_zone": code_int(code, 10),
        "end_zone": code_int(code, 11),
        "end_subzone": code_chars(code, 12),
        "skill_subtype": code_chars(code, 13),
        "num_players_numeric": code_int(code, 14),
        "custom_code": F.when((custom != "") & ~custom.rlike("^~+$"), custom),
    }


def point_scores(code: Column) -> tuple[Column, Column]:
    """Home and visiting score written in a point code ``[*a]pHH:VV``."""
    home = F.regexp_extract(code, POINT_SCORE_PATTERN, 1)
    visiting = F.regexp_extract(code, POINT_SCORE_PATTERN, 2)
    return F.nullif(home, F.lit("")).try_cast("int"), F.nullif(visiting, F.lit("")).try_cast("int")


def substitution_players(code: Column) -> tuple[Column, Column]:
    """Jersey going out and jersey coming in of a substitution code ``[*a]cOUT:IN``."""
    out = F.regexp_extract(code, SUBSTITUTION_PATTERN, 1)
    into = F.regexp_extract(code, SUBSTITUTION_PATTERN, 2)
    return F.nullif(out, F.lit("")).try_cast("int"), F.nullif(into, F.lit("")).try_cast("int")
