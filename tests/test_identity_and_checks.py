"""Identity clusters against a plain union-find; file checks against checking SQL."""

from __future__ import annotations

from datetime import datetime

import pytest

from table_compare import assert_same_rows
from rallylytics.functions.names import display_name
from rallylytics.operators.identity import identity_clusters
from rallylytics.operators.quality import duplicate_files, validate_scout_files
from rallylytics.plans import archive as jobs
from rallylytics.plans import archive_sql as sql
from rallylytics.sources import scout_text as st
from rallylytics.sources import tables


def union_find_clusters(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for player_id, spelling in pairs:
        a, b = find(("id", player_id)), find(("name", spelling))
        if a != b:
            parent[a] = b
    members = {}
    for player_id, _ in pairs:
        members.setdefault(find(("id", player_id)), set()).add(player_id)
    return {p: (min(ids), len(ids)) for ids in members.values() for p in ids}


@pytest.mark.parametrize("where", ["odd", "sf0.01", "sf0.1"])
def test_identity_clusters_match_union_find(spark, where):
    from table_compare import data_root

    rosters = st.rosters(st.lines(tables.scout_files(spark, str(data_root() / where))))
    pairs = [
        (r["player_id"], r["spelling"])
        for r in rosters.select("player_id", display_name(rosters["player_name"]).alias("spelling"))
        .where("player_id IS NOT NULL AND spelling IS NOT NULL")
        .distinct()
        .collect()
    ]
    expected = union_find_clusters(pairs)
    got = {r["player_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(rosters).collect()}
    assert got == expected


def test_identity_clusters_follow_chains(spark):
    # Made-up roster rows: ids linked only through a chain of shared spellings.
    rows = [
        ("f1", "-3", "Ana Lee"), ("f2", "-3", "Anna Lee"), ("f3", "-2", "Anna Lee"),
        ("f4", "-2", "Anna Leé"), ("f5", "-1", "Anna Leé"), ("f6", "-9", "Zoe Park"),
    ]
    rosters = spark.createDataFrame(rows, "source_file string, player_id string, player_name string")
    got = {r["player_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(rosters).collect()}
    assert got == {"-1": ("-1", 3), "-2": ("-1", 3), "-3": ("-1", 3), "-9": ("-9", 1)}


@pytest.mark.parametrize("where", ["odd", "sf0.1"])
def test_validate_scout_files_matches_sql(spark, where):
    from table_compare import data_root

    tables_dir = str(data_root() / where)
    assert_same_rows(jobs.validate_scout_files_job(spark, tables_dir), sql.VALIDATE_SCOUT_FILES_SQL, tables_dir)


def test_validation_flags_made_up_problems(spark):
    # Made-up uploads: two empty ones, one with only spaces, one without a play log,
    # and a copy of another file uploaded later.
    text = "[3MATCH]\n01/01/2024;;;;;;;7;\n[3SCOUT]\n*01SQ#~~~~~~~~~~00;;;;;;;;1;1;1;;\nzz;;;\n"
    files = spark.createDataFrame(
        [
            ("empty.dvw", datetime(2024, 1, 1), ""),
            ("empty again.dvw", datetime(2024, 1, 2), ""),
            ("blank.dvw", datetime(2024, 1, 1), "   \n"),
            ("noscout.dvw", datetime(2024, 1, 1), "[3MATCH]\n01/01/2024;;;\n"),
            ("a.dvw", datetime(2024, 1, 2), text),
            ("b.dvw", datetime(2024, 1, 3), text),
        ],
        "source_file string, modified_at timestamp, value string",
    )
    from rallylytics.operators.quality import validate_scout_files

    found = {(r["source_file"], r["line_no"], r["problem"]) for r in validate_scout_files(files).collect()}
    assert ("empty.dvw", None, "empty") in found
    assert ("empty.dvw", None, "duplicate_content") not in found
    assert ("empty again.dvw", None, "duplicate_content") in found
    assert ("blank.dvw", None, "empty") in found
    assert ("noscout.dvw", None, "no_scout_section") in found
    assert ("a.dvw", 5, "unknown_record") in found
    assert ("a.dvw", 4, "unknown_jersey") in found
    assert ("a.dvw", 4, "unfinished_rally") in found
    assert ("b.dvw", None, "duplicate_content") in found
    assert ("a.dvw", None, "duplicate_content") not in found


def test_file_with_only_a_byte_order_mark_has_no_play_log(spark):
    from rallylytics.operators.quality import validate_scout_files

    # Made-up upload: nothing but a byte-order mark.
    files = spark.createDataFrame(
        [("bom.dvw", datetime(2024, 1, 1), "\ufeff")], "source_file string, modified_at timestamp, value string"
    )
    found = {(r["source_file"], r["line_no"], r["problem"]) for r in validate_scout_files(files).collect()}
    assert found == {("bom.dvw", None, "no_scout_section")}


def test_headers_are_found_after_a_byte_order_mark_or_spaces(spark):
    # Made-up files: the only section starts right after the mark; a match header stands behind spaces.
    texts = {"mark.dvw": "\ufeff[3SCOUT]\n*p01:00\n", "spaces.dvw": "  [3MATCH]\n01/02/2025;;;;;;;7;\n[3SCOUT]\n"}
    texts["copy.dvw"] = texts["spaces.dvw"]
    files = spark.createDataFrame([(n, datetime(2025, 1, 1), t) for n, t in texts.items()], "source_file string, modified_at timestamp, value string")
    found = {tuple(r) for r in validate_scout_files(files).collect()}
    assert found == {("spaces.dvw", None, "duplicate_content")}
    assert {r["match_number"] for r in duplicate_files(files).collect()} == {"7"}
