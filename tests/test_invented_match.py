"""Exact reports for a small match written for this test.

The match text below is made up for the test: the last eight rallies of a set
from 20-20 between two invented teams. Home jersey 9 is missing from the roster
on purpose, one attack comes after the other side's reception, one set call and one
attack combination are not declared in the file.
"""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rallylytics.operators.archive import archive_facts
from rallylytics.operators.reports import attack_report, reception_report, serve_points, serve_report
from rallylytics.operators.selection import select_facts
from rallylytics.sources import scout_text as st

LINEUP_A = "1;4;3;1;{t};;2;3;4;1;5;6;2;3;1;4;5;6;"
LINEUP_B = "1;3;3;1;{t};;3;4;1;5;6;2;2;3;1;4;5;6;"
LINEUP_C = "1;3;2;1;{t};;3;4;1;9;6;2;3;1;4;5;6;2;"

HEADER = """[3VOLLEYSCOUT]
FILEFORMAT: 2.0
[3MATCH]
03/14/2024;18.00.00;2023/2024;;;;;9001;;1;;Z;
[3TEAMS]
1;Harbor;1;;;;
2;Summit;0;;;;
[3SET]
True;8-6;16-15;21-20;25-23;25;
True;;;;;25;
[3PLAYERS-H]
0;1;1;4;;;;;-101;MARIN;ANNA;MARIN;;;False;;;
0;2;2;1;;;;;-102;de vries;MILA;de vries;;;False;;;
0;3;3;2;;;;;-103;OKAFOR;Joy;OKAFOR;;;False;;;
[3PLAYERS-V]
1;1;4;3;;;;;-201;LIND;EVA;LIND;;;False;;;
1;2;5;1;;;;;-202;SATO;Yui;SATO;;;False;;;
1;3;6;2;;;;;-203;NOVAK;IVA;NOVAK;;;False;;;
[3ATTACKCOMBINATION]
X5;4;R;T;Fast outside;;0;4912;F;;
X1;3;R;Q;Quick middle;;0;4956;C;;
[3SETTERCALL]
K1;;Front quick;;0;0;0;0;;0;
[3SCOUT]
"""

PLAYS = [
    ("*P01>LUp", "", LINEUP_A, 10), ("*z4>LUp", "", LINEUP_A, 10),
    ("aP01>LUp", "", LINEUP_A, 10), ("az3>LUp", "", LINEUP_A, 10),
    ("a01SM+~~~51B~~~00", "", LINEUP_A, 10), ("*03RM-~~~51BM~~00B", "", LINEUP_A, 12),
    ("*02FO!~~~68C~~~00", "", LINEUP_A, 14), ("a02DO+~~~68C~~~00", "", LINEUP_A, 16),
    ("a01EM+~~~~2B~~~00", "", LINEUP_A, 17), ("a03AM-X1~37DT1~00", "", LINEUP_A, 18),
    ("*01DM#~~~37D~~~00", "", LINEUP_A, 19), ("*02EQ#K1C~3B~~~00", "", LINEUP_A, 20),
    ("*03AQ#X1~39AS1~00F", "", LINEUP_A, 21),
    ("*p21:20", "", LINEUP_A, 22),
    ("*P01", "", LINEUP_B, 30), ("*z3", "", LINEUP_B, 30),
    ("*03SQ#~~~15A~~~+1", "", LINEUP_B, 30), ("a03RQ=~~~15AL~~-1F", "", LINEUP_B, 31),
    ("*p22:20", "", LINEUP_B, 31),
    ("*03SM!~~~61C~~~+2", "", LINEUP_B, 40), ("a01RM#~~~61CM~~-2", "", LINEUP_B, 42),
    ("a03EQ#K7C~3D~~~-2", "", LINEUP_B, 43), ("a02AQ-X1~34CS1~-2", "", LINEUP_B, 44),
    ("*01DQ+~~~34C~~~+2", "", LINEUP_B, 45), ("*03EH+~~~~4A~~~+2", "", LINEUP_B, 46),
    ("*02AH#~~~45CT2~+2", "", LINEUP_B, 48), ("*p23:20", "", LINEUP_B, 49),
    ("*03SQ/~~~19D~~~+3", "", LINEUP_B, 64), ("a02RQ/~~~19DW~~-3", "", LINEUP_B, 65),
    ("*02ET+K1B~2C~~~+3", "", LINEUP_B, 66), ("*01AT#~~~21AH1~+3", "", LINEUP_B, 68),
    ("*p24:20", "", LINEUP_B, 68),
    ("*03SQ=~~~13B~~~+4", "", LINEUP_B, 90), ("ap24:21", "", LINEUP_B, 90),
    ("*c05:09", "", "1;0;0;1;{t};;", 100), ("az2", "", LINEUP_C, 110),
    ("a03SQ!~~~55C~~~-3", "", LINEUP_C, 110), ("*09RQ!~~~55CW~~+3F", "", LINEUP_C, 111),
    ("*01ET#K7F~3A~~~+3", "", LINEUP_C, 112), ("*09AT/X5~41CH2~+3F", "", LINEUP_C, 113),
    ("a01BT#~~~~2B~~~-3", "", LINEUP_C, 113), ("ap24:22", "", LINEUP_C, 114),
    ("a03SM-~~~56D~~~-2", "", LINEUP_C, 130), ("*02RM+~~~56DM~~+2B", "", LINEUP_C, 131),
    ("*01ET#K1B~3C~~~+2", "", LINEUP_C, 132), ("*03AT=X8~95AH1~+2B", "", LINEUP_C, 133),
    ("ap24:23", "", LINEUP_C, 134),
    ("a03SQ=~~~52C~~~-1", "", LINEUP_C, 150), ("*p25:23", "", LINEUP_C, 150),
    ("**1set", "", "2;3;2;1;{t};;3;4;1;9;6;2;3;1;4;5;6;2;", 150),
]


def match_text(line_end: str = "\n", bom: bool = False) -> str:
    rows = []
    for code, coordinates, tail, seconds in PLAYS:
        coords = coordinates.split(";") if coordinates else ["", "", ""]
        rows.append(f"{code};;;;{';'.join(coords)};;{tail.format(t=seconds)}")
    text = HEADER + "\n".join(rows) + "\n"
    text = text.replace("\n", line_end)
    return ("\ufeff" if bom else "") + text


@pytest.fixture(scope="module")
def facts(spark):
    files = spark.createDataFrame(
        [("&2024-03-14 9001 HAR-SUM.dvw", datetime(2024, 3, 15), match_text())],
        "source_file string, modified_at timestamp, value string",
    )
    return archive_facts(st.lines(files), None).cache()


def _rows(df):
    return {r["player"]: tuple(r)[1:] for r in df.collect()}


def test_counts(spark, facts):
    files = spark.createDataFrame(
        [("m.dvw", datetime(2024, 3, 15), match_text())], "source_file string, modified_at timestamp, value string"
    )
    assert st.play_records(st.lines(files)).count() == 50
    assert facts.count() == 41
    assert facts.where(F.col("skill") == "Point").count() == 8


def test_attack_report(facts):
    report = _rows(attack_report(select_facts(facts, ["Harbor"])))
    assert report == {
        "Anna Marin": (1, 1, 1.0, 1.0, 1.0),
        "Joy Okafor": (2, 1, 0.5, 0.0, 0.0),
        "Mila De Vries": (1, 0, 1.0, None, 1.0),
        "Total": (4, 2, 0.75, 0.5, 0.5),
    }


def test_reception_report(facts):
    report = _rows(reception_report(select_facts(facts, ["Harbor"])))
    assert report["Joy Okafor"] == (1, 0, 0, 0, 1, 0, 0, 1.0)
    assert report["Mila De Vries"] == (1, 0, 1, 0, 0, 0, 0, 0.0)
    assert report["Total"][:7] == (3, 0, 1, 1, 1, 0, 0)
    assert report["Total"][7] == pytest.approx(1 / 3)
    assert set(report) == {"Joy Okafor", "Mila De Vries", "Total"}


def test_serve_report(facts):
    report = _rows(serve_report(select_facts(facts, ["Harbor"])))
    assert report == {"Joy Okafor": (4, 1, 1, 3, 0.75), "Total": (4, 1, 1, 3, 0.75)}


def test_serve_points_keep_non_servers(facts):
    points = {(r["player_name"]): (r["serve_attempts"], r["serve_break_points"])
              for r in serve_points(select_facts(facts, ["Harbor"])).collect()}
    assert points == {"Joy Okafor": (4, 3), "Anna Marin": (0, 0), "Mila De Vries": (0, 0), None: (0, 0)}


def test_crunch_zone_by_rally(facts):
    for team, expected in (("Harbor", "FTTFTTTT"), ("Summit", "FTTTTTTT")):
        rows = (
            facts.where(F.col("team") == team)
            .groupBy("home_team_score", "visiting_team_score")
            .agg(F.min("line_no").alias("first"), F.first("crunch_zone").alias("crunch"))
            .orderBy("first")
            .collect()
        )
        assert "".join("T" if r["crunch"] else "F" for r in rows) == expected


def test_attack_set_calls(facts):
    calls = [r["atk_set_call"] for r in facts.where(F.col("skill") == "Attack").orderBy("line_no").collect()]
    assert calls == [None, "K1", "K7", None, "K1", "K7", "K1"]


@pytest.mark.parametrize("line_end,bom", [("\r\n", False), ("\n", True), ("\r\n", True)])
def test_line_ends_and_byte_order_mark_do_not_change_facts(spark, facts, line_end, bom):
    files = spark.createDataFrame(
        [("&2024-03-14 9001 HAR-SUM.dvw", datetime(2024, 3, 15), match_text(line_end, bom))],
        "source_file string, modified_at timestamp, value string",
    )
    other = archive_facts(st.lines(files), None)
    assert sorted(map(tuple, other.collect())) == sorted(map(tuple, facts.collect()))


def test_copies_count_separately(spark, facts):
    text = match_text()
    files = spark.createDataFrame(
        [("a.dvw", datetime(2024, 3, 15), text), ("a (copy).dvw", datetime(2024, 3, 16), text)],
        "source_file string, modified_at timestamp, value string",
    )
    report = _rows(attack_report(select_facts(archive_facts(st.lines(files), None), ["Harbor"])))
    assert report["Total"][:2] == (8, 4)


def test_unfinished_rally_has_no_outcome(spark):
    text = match_text().replace("*p25:23", "*P01")
    files = spark.createDataFrame(
        [("u.dvw", datetime(2024, 3, 15), text)], "source_file string, modified_at timestamp, value string"
    )
    facts = archive_facts(st.lines(files), None)
    final_serve = facts.where(F.col("skill") == "Serve").orderBy(F.col("line_no").desc()).first()
    assert final_serve["point_won_by"] is None and final_serve["bp"] is None


def test_scores_before_the_rally(spark):
    """The fifth rally ends 24:21, so its serve is hit at 24:20; the first one has no point before it."""
    files = spark.createDataFrame(
        [("m.dvw", datetime(2024, 3, 15), match_text())], "source_file string, modified_at timestamp, value string"
    )
    facts = archive_facts(st.lines(files), None, score_at="start")
    serves = facts.where(F.col("skill") == "Serve").orderBy("line_no").select(
        "home_team_score", "visiting_team_score", "score_diff", "crunch_zone"
    )
    assert [tuple(r) for r in serves.collect()] == [
        (0, 0, 0, False), (21, 20, 1, False), (22, 20, 2, True), (23, 20, 3, True), (24, 20, 4, False),
        (24, 21, -3, True), (24, 22, -2, True), (24, 23, -1, True),
    ]
    with pytest.raises(ValueError, match="moment"):
        archive_facts(st.lines(files), None, score_at="now")
